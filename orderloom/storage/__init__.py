"""Storage layer: a warehouse of Parquet tables and a staging area in the shared directory."""
