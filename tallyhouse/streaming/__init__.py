"""Structured Streaming jobs that incrementally update tables from new lines, facts and files."""
