"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import with_leaks
from tallyhouse.llm.language_id import fit_language_filters, with_language
from tallyhouse.llm.language_model import fit_language_model
from tallyhouse.llm.neighbours import build_index
from tallyhouse.llm.packing import chunk_documents, pack_chunks
from tallyhouse.llm.repeats import with_repeats_removed
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.token_shards import write_token_shards
from tallyhouse.llm.tokenizing import resolve_tokenizer_path, with_token_ids
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    ToxicityConfig,
    fit_toxicity,
    sample_labelled_texts,
)
from tallyhouse.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
PACKING_END_ID = 1
SHARD_END_ID = 2
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: documents, labels, benchmark or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.with_scores(documents).select("doc_id", held_out, "score", predicted)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labelled documents."""
    config = ToxicityConfig()
    return fit_toxicity(
        sample_labelled_texts(documents, labels, config.max_examples), config
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return with_leaks(*tables).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a checksum of the remaining bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repeats_removed(documents).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each chunk a sequence and offset, replacing its token ids with a checksum."""
    tokenized = with_token_ids(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    chunks = chunk_documents(tokenized, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return build_index(vectors).search(query_vectors, NUM_NEIGHBOURS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return with_token_counts(documents, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back, and return each document's location and checksum."""
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        f"{create_scratch_dir(spark, 'output')}/tokens",
        resolve_tokenizer_path(WORD_TOKENIZER),
        SHARD_END_ID,
    )
    return shards.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of them when fitting the filters."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    filters = fit_language_filters(documents.filter(~held_out))
    return with_language(documents, filters).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Flag documents in the held-out fold. A document with a null id is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
