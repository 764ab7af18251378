"""Readers for the raw tables: Parquet tables and CSV exports."""
