"""Readers and writers for spreadsheets, CSV, Parquet tables and relational databases."""
