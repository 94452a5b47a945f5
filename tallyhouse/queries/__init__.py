"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

The directory is treated as read-only and holds one ``<table>.parquet`` per input listed in the
README. Output goes to a new directory on shared storage that exists for the lifetime of the
application; jobs that modify the warehouse operate on a copy there.

Each module has a companion ``<module>_sql`` with equivalent reference queries in DuckDB SQL. The
tests compare their results.
"""
