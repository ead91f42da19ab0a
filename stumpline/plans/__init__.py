"""Batch ETL jobs. Each is safe to rerun after an interruption."""
