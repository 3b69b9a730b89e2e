"""Column expressions shared by the operators. All of them are built-ins that run in the JVM."""
