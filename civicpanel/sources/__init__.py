"""I/O for Parquet tables, file stores, CSV pages, JSON responses and working directories."""
