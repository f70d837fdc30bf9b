"""Structured Streaming jobs over watched directories of listing CSV files."""
