"""Readers and writers for text files, text reports, Parquet tables and persisted state."""
