"""Data sources: Parquet tables, CSV files, JSON documents and paginated APIs."""
