"""Storage layer: the shared scratch directory and Parquet table stores with atomic commits."""
