"""Market and economic data on Spark: feed parsing, keyed tables, incremental loads and data quality checks."""

__version__ = "0.1.0"
