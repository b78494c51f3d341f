"""Predefined queries that run every job and report against a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame. The directory holds one `<table>.parquet` per
table and is treated as read-only: jobs run against a fresh warehouse in the shared scratch directory.

Where a query can be expressed in plain SQL, a `.sql` file of the same name is stored alongside it. It is written
for DuckDB, shares no code with the library, and serves as the reference implementation in the tests.
"""
