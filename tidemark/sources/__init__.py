"""Readers: Parquet tables, text and CSV files, topic messages, change logs."""
