"""Predefined reports and jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that persist output write
it to a new folder in the shared scratch space, then read it back and return it.
Each ``*_sql`` module holds DuckDB reference SQL used to test the matching query module.
"""
