"""Catalog metadata for plain Parquet tables, which have no embedded model."""
