"""Storage layer: the Parquet warehouse and the shared scratch folder."""
