"""Hamming distance self-join over a binary trie of 64-bit fingerprints.

Nodes at the same depth are traversed in pairs. Taking different branches adds one to the distance,
and a pair is pruned as soon as it exceeds the maximum distance.

To distribute the work, the bits are split into ``max_distance + 1`` blocks, so any matching pair
must agree on at least one whole block. Each block in turn becomes an exact-match prefix of the
trie, and the subtries below it are joined independently. Oversized subtries are split recursively
in the same way, which bounds the number of leaves per task.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored, union_all
from tallyhouse.llm.tasks import rebatch_by_key
from tallyhouse.llm.words import lengths_to_offsets
from tallyhouse.operators.joins import lookup

_LEAVES_PER_BATCH = 50_000
_PAIRS_AT_ONCE = 100_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie_size: int
) -> DataFrame:
    """Return ``left``, ``right`` edges that span each connected component of similar fingerprints.

    The components are the same as those formed by all pairs within ``max_distance``. The
    ``fingerprint`` column must be unique. A task emits at most one edge per fingerprint, regardless
    of how many matches it finds.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtrie", _LEAVES_PER_BATCH):
            subtries = batch["subtrie"].to_numpy()
            leaves = batch["fingerprint"].to_numpy()
            leaves = leaves[np.lexsort((leaves.view(np.uint64), subtries))]
            roots = np.arange(len(leaves))
            for left, right in find_pairs_within_distance(
                subtries, leaves.view(np.uint64), max_distance
            ):
                _union_sets(roots, left, right)
            has_edge = leaves[roots] != leaves
            yield pa.record_batch(
                {"left": leaves[has_edge], "right": leaves[roots[has_edge]]}
            )

    members_df = _partition_into_subtries(
        fingerprints, max_distance, max_subtrie_size
    ).select("subtrie", "fingerprint")
    partitioned_df = members_df.repartition("subtrie").sortWithinPartitions("subtrie")
    return partitioned_df.mapInArrow(find_edges, "left long, right long")


def find_pairs_within_distance(
    subtries: np.ndarray, leaves: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for leaves in the same subtrie within ``max_distance`` bits.

    Inputs must be sorted by subtrie and leaf, so each node is a contiguous range. A node pair is
    stored as a column holding both ranges and the accumulated distance. Depth-first traversal
    bounds the number of pairs in memory.
    """
    offsets = lengths_to_offsets(np.unique(subtries, return_counts=True)[1])
    starts, stops = offsets[:-1], offsets[1:]
    stack = [(63, np.stack([starts, stops, starts, stops, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        # Single-leaf nodes cannot branch further, so compare their fingerprints directly.
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if bit >= 0:
            children = _expand_child_pairs(
                pairs[:, ~is_leaf_pair], leaves, bit, max_distance
            )
            for batch_start in range(0, children.shape[1], _PAIRS_AT_ONCE):
                stack.append(
                    (bit - 1, children[:, batch_start : batch_start + _PAIRS_AT_ONCE])
                )


def _expand_child_pairs(
    pairs: np.ndarray, leaves: np.ndarray, bit: int, max_distance: int
) -> np.ndarray:
    zero_counts = lengths_to_offsets(leaves & np.uint64(1 << bit) == 0)
    left, right = (
        (start, start + zero_counts[stop] - zero_counts[start], stop)
        for start, stop in (pairs[:2], pairs[2:4])
    )
    children = []
    for left_bit, right_bit in product((0, 1), repeat=2):
        distances = pairs[4] + (left_bit != right_bit)
        child = np.stack(
            [
                *left[left_bit : left_bit + 2],
                *right[right_bit : right_bit + 2],
                distances,
            ]
        )
        is_valid = (
            (child[0] < child[1]) & (child[2] < child[3]) & (child[0] <= child[2])
        )
        children.append(child[:, is_valid & (distances <= max_distance)])
    return np.concatenate(children, axis=1)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, pointing every element to the lowest index in its set."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_subtrie_size: int
) -> DataFrame:
    members_df = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("subtrie"),
        F.col("fingerprint").alias("below"),
    )
    num_blocks = max(max_distance + 1, 2)
    remaining_bits = 64
    completed_dfs = []
    while block_width := remaining_bits // num_blocks:
        members_df = _explode_bit_blocks(members_df, num_blocks, block_width)
        remaining_bits = remaining_bits - block_width
        sizes_df = members_df.groupBy("subtrie").count()
        oversized_df = stored(
            sizes_df.filter(F.col("count") > max_subtrie_size).select("subtrie")
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(lookup(members_df, oversized_df, ["subtrie"], "left_anti"))
        members_df = stored(lookup(members_df, oversized_df, ["subtrie"], "left_semi"))
    return union_all([*completed_dfs, members_df])


def _explode_bit_blocks(
    members_df: DataFrame, num_blocks: int, block_width: int
) -> DataFrame:
    """Emit one row per bit block of ``below``, moving that block into the ``subtrie`` key."""
    block_structs = []
    for bit_offset in range(0, num_blocks * block_width, block_width):
        upper_bits = F.shiftrightunsigned("below", bit_offset)
        subtrie_key = F.xxhash64(
            "subtrie", F.lit(bit_offset), upper_bits.bitwiseAND(2**block_width - 1)
        )
        other_bits = F.shiftleft(
            F.shiftrightunsigned(upper_bits, block_width), bit_offset
        )
        other_bits = other_bits.bitwiseOR(F.col("below").bitwiseAND(2**bit_offset - 1))
        block_structs.append(
            F.struct(subtrie_key.alias("subtrie"), other_bits.alias("below"))
        )
    return members_df.select("fingerprint", F.inline(F.array(*block_structs)))
