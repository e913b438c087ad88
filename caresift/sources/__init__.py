"""Readers and writers: Parquet tables, raw extract lines and CSV hand-off files."""
