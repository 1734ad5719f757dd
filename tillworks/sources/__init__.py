"""Readers and writers for Parquet folders, strict CSV and the versioned warehouse."""
