"""Data quality checks for incoming data, the pre-load quality gate, and diagnostic reports."""
