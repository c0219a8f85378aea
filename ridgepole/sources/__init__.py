"""Readers and writers: explicit schemas, Parquet and CSV tables, uploads and model bundles."""
