"""Storage layer: the Parquet table warehouse and the shared scratch directory."""
