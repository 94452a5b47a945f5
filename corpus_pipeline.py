"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains the toxicity labels and the benchmark. Every stage except the last preserves the input
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    read_table,
    train_toxicity_model,
)
from tallyhouse.llm.repeats import strip_repeats
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import stored


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Drops nothing without labels."""
    return train_toxicity_model(docs, read_table(spark, data_dir, "labels")).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and drop documents with no other content.

    ``n_chars`` is recomputed unless the text is null.
    """
    deduplicated_df = strip_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Assign each chunk a position in a sequence. Null or empty text yields only an EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
