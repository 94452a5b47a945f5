"""Retail sales analytics on Apache Spark.

The package contains column expressions (``functions``), DataFrame transformations (``operators``),
readers and writers (``sources``), batch jobs (``plans``) and streaming jobs (``streaming``).
``queries`` runs each of them against a directory of Parquet tables.
"""

__version__ = "0.1.0"
