"""Test SimHash fingerprints, the trie self-join and grouping against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import hamming_trie, queries
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    generate_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: set[int], max_distance: int = 2
) -> dict[int, frozenset]:
    components = {}
    for seed in fingerprints:
        if seed not in components:
            group = [seed]
            for current in group:
                neighbours = {
                    other
                    for other in fingerprints
                    if ((current ^ other) % 2**64).bit_count() <= max_distance
                }
                group.extend(neighbours - set(group))
            components |= dict.fromkeys(group, frozenset(group))
    return components


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components({value for _, value in fingerprints})
    docs_with_ids = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in docs_with_ids if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicate_chain() -> list[tuple]:
    """Build transitively linked single-word edits of a text, plus duplicates and edge cases."""
    words, rows = generate_words(1, 900), []
    for i in range(60):
        words[i * 13] = f"edit{i}"
        rows.append((500 - i, " ".join(words)))
    return (
        rows
        + [(600 + i, "the same short text") for i in range(40)]
        + make_edge_case_rows()
    )


def random_walk(steps: int) -> set[int]:
    rng = random.Random(steps)
    walk = [0, -1, 2**63 - 1]
    for _ in range(steps):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        walk.append((rng.choice(walk) % 2**64 ^ flip_mask ^ 2**63) - 2**63)
    return set(walk)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_join_finds_each_pair_within_distance_once(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 500)
    leaves = np.sort(np.array(list(random_walk(400))).view(np.uint64))
    batches = hamming_trie.find_pairs_within_distance(
        np.zeros(len(leaves)), leaves, budget
    )
    within_distance = np.triu(np.bitwise_count(leaves[:, None] ^ leaves) <= budget, 1)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*within_distance.nonzero())
    )


def test_splitting_large_subtries_preserves_connectivity(spark):
    fingerprints = random_walk(300)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    roots = dict(
        find_connected_components(hamming_trie.find_spanning_edges(df, 2, 12)).collect()
    )
    expected = {
        value: min(group) for value, group in reference_components(fingerprints).items()
    }
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_finds_chain_and_star_components_without_broadcast_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(900, n) for n in range(100, 400)]
        + [(50, 50)]
    )
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    expected = dict.fromkeys(range(1, 13), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )
    assert sorted(roots_df.collect()) == sorted(expected.items())


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = make_near_duplicate_chain()
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter((i, value % 2**64, root) for i, value, root in actual) == Counter(
        reference_groups(rows)
    )
    assert len({root for _, _, root in actual}) < len({value for _, value, _ in actual})


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_chain()
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    groups = reference_groups(rows)
    components = reference_components({value for _, value, _ in groups})
    assert deduplicated_df.columns == df.columns
    actual = [
        (row.doc_id, components[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(
        {(root, components[value]) for _, value, root in groups}
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_query_matches_brute_force(spark, sample_dir):
    groups = reference_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(doc_id, f"{value:016x}", root) for doc_id, value, root in groups]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
