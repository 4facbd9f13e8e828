"""Data sources: Parquet tables, CSV exports and xlsx workbooks."""
