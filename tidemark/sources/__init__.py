"""Readers: parquet tables, text lines, '::'-delimited files and message topics."""
