"""Readers and writers for staged files, match documents, Parquet tables and scratch folders."""
