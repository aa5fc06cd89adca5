"""Structured Streaming jobs that keep Parquet tables up to date."""
