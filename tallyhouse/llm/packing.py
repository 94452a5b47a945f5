"""Pack tokenized documents into as few training sequences as possible, using minimum bin slack.

Each sequence starts with the longest remaining chunk. A bitset subset-sum over the remaining
lengths finds the chunks that best fill the sequence, and those are removed from the pool.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored, flatten_document
from tallyhouse.llm.tokenizing import ID_BYTES


def chunk_documents(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` produce multiple chunks, all full except the last.
    """
    starts = F.sequence(F.lit(0), F.length("ids") - 1, F.lit(capacity * ID_BYTES))
    starts = F.when(F.length("ids") > 0, starts)
    chunks_df = tokenized_df.select(
        "doc_id", "ids", F.posexplode(starts).alias("piece", "at")
    )
    ids = F.substring("ids", F.col("at") + 1, capacity * ID_BYTES)
    return chunks_df.select(
        "doc_id",
        "piece",
        (F.col("at") / ID_BYTES).cast("long").alias("start"),
        (F.length(ids) / ID_BYTES).cast("long").alias("length"),
        ids.alias("ids"),
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int, pool_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Chunks are hash-partitioned evenly into pools of about ``pool_size``, regardless of their ids.
    Each pool is packed independently, which wastes about half a sequence per pool. Only lengths
    are shuffled to the pools. The job fails if any ``length`` is not between 1 and ``capacity``.
    """
    indexed_df = stored(
        chunks_df.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("document"),
        )
    )
    num_pools = max(math.ceil(indexed_df.count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        row_ids = pool["row"].to_numpy()
        lengths = pool["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        for indices in fill_bins(lengths, capacity):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = row_ids[indices[0]], offset
                offset += lengths[index]
        return pa.table(
            {"row": row_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled_df = indexed_df.select(
        "row", "document.length", F.pmod(F.xxhash64("row"), num_pools).alias("pool")
    )
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "row long, sequence_id long, offset long"
    )
    assignment = F.struct("sequence_id", "offset").alias("added")
    return flatten_document(
        indexed_df.join(assignments_df, "row").select("document", assignment)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = packed_df.groupBy("sequence_id").agg(chunks)
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def fill_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the item indices of each bin, longest first. Equal-length items keep input order."""
    items_by_length = defaultdict(list)
    for item in reversed(range(len(lengths))):
        items_by_length[lengths[item]].append(item)
    if not all(length and 0 < length <= capacity for length in items_by_length):
        raise ValueError(f"every length must be between 1 and {capacity}")
    available_lengths = sorted(items_by_length)

    def pop_item(length: int) -> int:
        if len(items_by_length[length]) == 1:
            del available_lengths[bisect_left(available_lengths, length)]
        return items_by_length[length].pop()

    while available_lengths:
        slack = capacity - available_lengths[-1]
        longest_item = pop_item(available_lengths[-1])
        yield [
            longest_item,
            *map(
                pop_item, _find_best_subset(available_lengths, items_by_length, slack)
            ),
        ]


def _find_best_subset(
    available_lengths: list[int], items_by_length: dict[int, list], slack: int
) -> list[int]:
    """Return the lengths with the largest sum up to ``slack``, saving short ones for later bins."""
    mask = (2 << slack) - 1
    reachable_sums = 1
    steps = []
    for index in reversed(range(bisect_right(available_lengths, slack))):
        length = available_lengths[index]
        for _ in range(min(len(items_by_length[length]), slack // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= reachable_sums << length & mask
        if reachable_sums >> slack:
            break
    total = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
