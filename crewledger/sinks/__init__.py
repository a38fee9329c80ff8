"""Sinks for validated CSV and Parquet output, and for tables loaded one batch at a time."""
