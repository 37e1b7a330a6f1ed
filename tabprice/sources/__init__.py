"""Readers and writers: Parquet tables, CSV exports, request decoding and model folders."""
