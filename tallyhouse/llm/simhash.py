"""Near-duplicate detection: group documents by a trie self-join on their SimHash fingerprints."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.hamming_trie import find_spanning_edges
from tallyhouse.llm.tables import DOCUMENT_KEY, with_document_key, stored, sanitize_text
from tallyhouse.llm.tasks import map_texts
from tallyhouse.operators.joins import lookup

_SHINGLES_PER_BATCH = 60_000


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. ``largest_subtrie`` only limits the work per task."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    largest_subtrie: int = 50_000


def fingerprint(text: Column, rules: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    forms a single shingle, and a text with no words has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text.split(), rules) for text in lowercased], pa.int64()
        )

    return map_texts(fingerprint_batch, "long", text)


def find_near_duplicate_groups(
    documents: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are connected components, so matches are transitive. Texts without words are grouped like
    any others. Null ids are ignored, so ``component_id`` is null only if all ids in the group are.
    """
    fingerprints = stored(
        documents.select(
            "doc_id", fingerprint(sanitize_text(), rules).alias("fingerprint")
        )
    )
    min_ids = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    with_roots = stored(_with_component_roots(min_ids, rules))
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    component_lookup = lookup(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, by smallest ``doc_id`` with nulls last."""
    keyed_documents = with_document_key(documents)
    sort_key = F.struct(F.isnull("document.doc_id").alias("nameless"), *DOCUMENT_KEY)
    fingerprints = keyed_documents.select(
        fingerprint(sanitize_text("document.text"), rules).alias("fingerprint"),
        sort_key.alias("first"),
    )
    min_keys = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("first").alias("first"))
    )
    canonical_keys = (
        _with_component_roots(min_keys, rules)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    canonical_keys = stored(canonical_keys.select("first.*"))
    return (
        keyed_documents.dropDuplicates(DOCUMENT_KEY)
        .join(canonical_keys, DOCUMENT_KEY)
        .select("document.*")
    )


def _with_component_roots(fingerprints: DataFrame, rules: SimHashConfig) -> DataFrame:
    """Add each fingerprint's connected component ``root``. Fingerprints must be distinct."""
    roots = find_connected_components(
        find_spanning_edges(fingerprints, rules.max_distance, rules.largest_subtrie)
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_simhash(words: list[bytes], rules: SimHashConfig) -> int:
    shingle_size = min(rules.shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch_size = min(_SHINGLES_PER_BATCH, num_shingles - batch_start)
        shifted_words = (
            words[start : start + batch_size]
            for start in range(batch_start, batch_start + shingle_size)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(rules.seed)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8", batch_size).view(np.uint8))
        bit_counts += bits.reshape(batch_size, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )
