"""Readers and writers: the Parquet tables, listing CSV, the result-page archive."""
