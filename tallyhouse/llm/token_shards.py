"""Store a tokenized corpus as wavelet matrix shards that can be fully decoded or queried in place.

``shards`` holds one Zstandard-compressed Parquet file per shard, with the bit planes, their rank
directories, the alphabet, and the document ids and lengths. ``parts`` holds the corpus offset at
which each partition's shards start. Spark writes the files, so any file system is supported and
task retries do not produce duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallyhouse.folders import Folder
from tallyhouse.llm.tables import sanitize_text
from tallyhouse.llm.tasks import CachedBroadcast, iter_text_slices
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.llm.wavelet import BitPlane, WaveletMatrix
from tallyhouse.llm.words import to_binary_array, lengths_to_offsets
from tallyhouse.session import create_small_dataframe

_SHARDS_SCHEMA = (
    "part long, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " alphabet binary, planes array<binary>"
)
_PARTITIONS_SCHEMA = StructType().add("part", LongType()).add("start", LongType())
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def write_token_shards(
    documents_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    tokens_per_shard: int = 2**22,
) -> TokenShards:
    """Write each document's token ids, followed by ``eos_id``, in ascending ``doc_id`` order.

    Null ids sort last, and ties are broken by text hash. A shard is flushed after the document that
    brings it to ``tokens_per_shard``, so documents never span shards. The folder is published
    atomically and only overwrites earlier output.
    """
    spark = documents_df.sparkSession
    encoder = CachedBroadcast(spark, Encoder(tokenizer_file, eos_id))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids = []
        sequences = []
        start = 0
        num_tokens = 0
        for doc_id, token_ids in _encode_documents(batches, encoder.value):
            doc_ids.append(doc_id)
            sequences.append(token_ids)
            num_tokens += len(token_ids)
            if num_tokens >= tokens_per_shard:
                yield _build_shard_row(start, doc_ids, sequences)
                doc_ids = []
                sequences = []
                start = start + num_tokens
                num_tokens = 0
        if sequences:
            yield _build_shard_row(start, doc_ids, sequences)

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    texts_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "source": F.spark_partition_id()}
    )
    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    sorted_df = texts_df.repartitionByRange(*sort_keys, "source").sortWithinPartitions(
        *sort_keys
    )
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        build_shards, _SHARDS_SCHEMA
    )
    with Folder(spark, path).publication() as staging:
        shards_df.write.options(**_SHARD_WRITE_OPTIONS).parquet(
            f"{staging.path}/shards"
        )
        written_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{staging.path}/shards")
        partition_sizes = dict(
            sorted(written_df.groupBy("part").sum("n_tokens").collect())
        )
        partition_offsets = zip(
            partition_sizes, accumulate(partition_sizes.values(), initial=0)
        )
        create_small_dataframe(spark, partition_offsets, _PARTITIONS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{staging.path}/parts")
    return TokenShards(spark, path)


@dataclass(frozen=True)
class TokenShards:
    """Reads a folder of token shards. Positions are zero-based token offsets in the whole corpus."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

        def decode_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(shard.matrix.decode(), shard.offsets),
            }

        return self._per_shard(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each ``position``, skipping positions outside the corpus."""
        query_positions = np.array(positions, np.int64)

        def lookup_tokens(shard: _Shard) -> dict:
            matched_positions = query_positions[
                (query_positions >= shard.start)
                & (query_positions < shard.start + shard.offsets[-1])
            ]
            token_ids = shard.matrix.access(matched_positions - shard.start)
            return {"position": matched_positions, "token": token_ids.astype(np.int64)}

        return self._per_shard(lookup_tokens, "position long, token long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each requested ``token``."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            counts = np.fromiter(map(shard.matrix.count, query_ids), np.int64)
            return {"token": query_ids, "count": counts}

        shard_counts_df = self._per_shard(count_tokens, "token long, count long")
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._per_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _per_shard(self, func: Callable[[_Shard], dict], schema: str) -> DataFrame:
        partition_offsets = dict(
            self.spark.read.schema(_PARTITIONS_SCHEMA)
            .parquet(f"{self.path}/parts")
            .collect()
        )

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(func(_open_shard(row, partition_offsets)))

        shards_df = self.spark.read.schema(_SHARDS_SCHEMA).parquet(
            f"{self.path}/shards"
        )
        return shards_df.mapInArrow(map_shards, schema)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            token_ids, offsets = encoder(batch["text"][text_slice])
            yield from zip(
                batch["doc_id"][text_slice].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            )


def _build_shard_row(
    start: int, doc_ids: list[int | None], sequences: list[np.ndarray]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(sequences))
    lengths = list(map(len, sequences))
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "start_in_part": [start],
            "n_tokens": [sum(lengths)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [lengths],
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": [[plane.to_bytes() for plane in matrix.planes]],
        }
    )


def _open_shard(row: pa.StructScalar, partition_offsets: dict[int, int]) -> _Shard:
    planes = [
        BitPlane.from_bytes(data, row["n_tokens"].as_py())
        for data in row["planes"].as_py()
    ]
    return _Shard(
        partition_offsets[row["part"].as_py()] + row["start_in_part"].as_py(),
        row["doc_ids"].values,
        lengths_to_offsets(row["lengths"].values.to_numpy()),
        WaveletMatrix(np.frombuffer(row["alphabet"].as_py(), "<u4"), planes),
    )
