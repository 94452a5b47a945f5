"""DataFrame helpers for the corpus operators: text sanitizing, document keys and materialization."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize, staged
from tallyhouse.session import default_settings

# Distinguishes documents even with null or duplicate ids, and avoids skew from duplicate texts.
DOCUMENT_KEY = ["id_key", "text_key"]

# Shuffle files are never read again once a result is materialized, but Spark keeps them by default.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns, nesting the input in ``document`` to avoid name clashes."""
    return documents_df.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(F.col("text"), F.isnull("doc_id")).alias("text_key"),
        F.struct("*").alias("document"),
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return flatten_document(
        rows.select(F.struct("*").alias("document"), struct_col.alias("added"))
    )


def flatten_document(rows: DataFrame) -> DataFrame:
    """Flatten the ``document`` and ``added`` structs in order, preferring ``added`` on name clashes."""
    added_names = {name.lower() for name in rows.schema["added"].dataType.names}
    field_names = [
        name
        for name in rows.schema["document"].dataType.names
        if name.lower() not in added_names
    ]
    return rows.select(
        *[F.col("document")[name].alias(name) for name in field_names], "added.*"
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss, and read it back."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like :func:`stored`, but only for the duration of a ``with`` block."""
    with ExitStack() as stack:
        with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            staged_df = stack.enter_context(staged(rows))
        yield staged_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
