"""Jobs that chain operators to read from and write to a store. Each job is safe to rerun."""
