"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, repeats
from tallyhouse.llm.repeats import (
    SubstringDedupConfig,
    strip_repeats,
    with_repeats_removed,
)
from tallyhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], rules: SubstringDedupConfig
) -> None:
    results = with_repeats_removed(documents(spark, rows), rules).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, rules.window))


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from([1, 2, 70_000]).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol))
    ),
    st.integers(1, 6),
)
def test_suffix_array_and_lcp_match_brute_force(pattern, num_copies):
    text = pattern * num_copies
    suffix_array = build_suffix_array(np.array(text, np.int64))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, lcp_lengths = compute_permuted_lcp(
        np.array(text, np.int64), suffix_array
    )
    prefixes = [
        os.path.commonprefix([text[pos:], text[prev_pos:]])
        for pos, prev_pos in enumerate(predecessors)
    ]
    assert lcp_lengths.tolist() == list(map(len, prefixes))


def test_handles_edge_case_rows_and_window_boundaries(spark):
    full_window = generate_text(1, 99)[:200]
    below_window = generate_text(2, 99)[:199]
    split_text = generate_text(3, 99)[:300]
    rows = [
        (1, f"A{full_window}B"),
        (2, full_window),
        (3, f"C{below_window}D"),
        (4, f"E{below_window}F"),
        (5, split_text),
        (6, split_text[:150]),
        (7, split_text[150:]),
        (8, f"{generate_text(4, 60)}G{generate_text(5, 20)}H{generate_text(4, 60)}"),
        (9, "y" * 200),
        (10, "x" * 201),
        (11, "wv" * 101),
    ]
    assert_matches_reference(
        spark, rows + make_edge_case_rows(), SubstringDedupConfig()
    )


@pytest.mark.parametrize("window", [1, 14])
def test_results_are_independent_of_anchor_skew_and_task_boundaries(
    spark, configure, monkeypatch, window
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    monkeypatch.setattr(repeats, "_FOLDED_AT_ONCE", 500)
    monkeypatch.setattr(repeats, "_HASHED_AT_ONCE", 64)
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(100)]
    assert_matches_reference(
        spark, rows, SubstringDedupConfig(window, shard_segments=16)
    )


def test_removes_passage_shared_by_all_documents_without_broadcast_joins(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (
            n,
            f"{generate_text(n, 50)} {generate_text(0, 70)} {generate_text(n + 1000, 50)}",
        )
        for n in range(1, 300)
    ]
    assert_matches_reference(spark, rows, SubstringDedupConfig(shard_segments=128))


def test_strip_repeats_returns_valid_utf8_and_preserves_clean_documents(spark):
    shared_text = generate_text(1, 80)
    rows = [
        (1, f"aé{shared_text}éb"),
        (2, f"cũ{shared_text}èd"),
        (3, shared_text),
        (4, None),
        (5, generate_text(2, 80)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = strip_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "ab"),
        (2, "cd"),
        *rows[3:],
    ]


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], SubstringDedupConfig())


def test_query_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, spans, retained_bytes in reference_remove_repeats(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 200
    ):
        num_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
