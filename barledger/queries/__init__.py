"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a store, or a snapshot of a store and its inputs with one ``<table>.parquet`` per
table. It is read-only: queries that modify tables use a new store under ``spark.checkpoint.dir``,
initialised with the same rows. Each module's companion ``*_sql.py`` has the equivalent DuckDB SQL.
"""
