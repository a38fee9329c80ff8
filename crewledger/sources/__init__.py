"""Data sources: Parquet tables, CSV folders, branch-office extracts and their archive."""
