"""Test the latent space against a dense SVD, and leak detection on injected benchmark items."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from tallyhouse.llm import latent, queries
from tallyhouse.llm.decontamination import (
    DecontaminationConfig,
    SubsequenceMatcher,
    drop_contaminated,
    with_leaks,
)
from tallyhouse.llm.words import split_normalized_words, hash_words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    generate_words,
)

BENCHMARK_ITEMS = {
    item_id: generate_words(7000 + item_id, 15 + 5 * item_id) for item_id in range(12)
}


def make_benchmark_df(spark, extra_rows=()):
    items = [(item_id, " ".join(item)) for item_id, item in BENCHMARK_ITEMS.items()]
    return spark.createDataFrame([*items, *extra_rows], "item_id long, text string")


def make_document_containing(seed: int, passage: list[str]) -> str:
    return " ".join(
        [*generate_words(seed, 40 + seed), *passage, *generate_words(seed + 100, 70)]
    )


def perturb_item(item: list[str], pattern: str) -> list[str]:
    """Replace the words at positions marked ``x`` in the repeating pattern."""
    return [
        f"other{pos}" if pattern[pos % len(pattern)] == "x" else word
        for pos, word in enumerate(item)
    ]


def count_leaked_items(leaks_df) -> Counter:
    return Counter(
        (row.doc_id, leak.item_id) for row in leaks_df.collect() for leak in row.leaks
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aAbé É’—,\n\u0301東🙂1") | st.characters(codec="utf-8")
        )
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = pa.array(
        [*texts, "abcdefgh12345678x 12345678abcdefghx abcdefgh12345678y"], pa.string()
    )
    words, (hashes, offsets) = split_normalized_words(texts), hash_words(texts)
    assert offsets.tolist() == words.offsets.tolist()
    assert (
        len(set(zip(hashes, words.codes))) == len(set(hashes)) == len(set(words.codes))
    )


@settings(deadline=None, max_examples=40)
@given(*[st.lists(st.integers(0, 4), min_size=1, max_size=30)] * 2, st.integers(1, 12))
def test_bit_parallel_lcs_matches_dynamic_programming(item, text, num_copies):
    item, text = item * num_copies, text * num_copies
    lengths = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        extended_length = lengths[i, j] + (item[i] == text[j])
        lengths[i + 1, j + 1] = max(
            lengths[i, j + 1], lengths[i + 1, j], extended_length
        )
    matcher = SubsequenceMatcher(
        np.array([9, *item], np.uint64), np.array([0, 1, len(item) + 1])
    )
    stops = np.arange(len(text) + 1)
    actual = matcher.lengths(
        np.ones_like(stops), np.array(text, np.uint64), 0 * stops, stops
    )
    assert actual.tolist() == lengths[-1].tolist()


@pytest.mark.parametrize("power_iterations", [0, 1])
def test_distributed_svd_matches_dense_svd(spark, monkeypatch, power_iterations):
    monkeypatch.setattr(latent, "_PASSAGES_AT_ONCE", 4)
    texts = [generate_text(size, size) for size in (0, 1, 16, 32, 33, 100, 150)]
    hashes, offsets = hash_words(pa.array(texts))
    counts = np.array(
        [
            np.bincount(features[start : start + 32], minlength=latent.NUM_FEATURES)
            for features in np.split(
                (hashes % latent.NUM_FEATURES).astype(int), offsets[2:-1]
            )
            for start in range(0, max(len(features) - 16, 1), 16)
        ]
    )
    tfidf = counts * (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True) * np.sqrt(len(tfidf))
    docs_df = documents(spark, list(enumerate(texts))).select("text")
    latent_space = latent.fit_latent_space([docs_df], 30, power_iterations)
    assert latent_space.singular_values == pytest.approx(
        np.linalg.svdvals(tfidf), rel=1e-3
    )


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    exact_copies = [
        (item_id, make_document_containing(item_id, item))
        for item_id, item in BENCHMARK_ITEMS.items()
    ]
    paraphrase = perturb_item(BENCHMARK_ITEMS[9][:-3], ".x.x.")
    rows = [
        (20, make_document_containing(20, [", ".join(BENCHMARK_ITEMS[3]).upper()])),
        (21, make_document_containing(21, perturb_item(BENCHMARK_ITEMS[8], "...x"))),
        (22, make_document_containing(22, paraphrase + BENCHMARK_ITEMS[9][-3:])),
        (23, make_document_containing(23, paraphrase)),
        (24, make_document_containing(24, sorted(BENCHMARK_ITEMS[10]))),
        (26, make_document_containing(26, BENCHMARK_ITEMS[11][5:30])),
        (
            27,
            make_document_containing(
                27, BENCHMARK_ITEMS[0][:5] + BENCHMARK_ITEMS[0][-3:]
            ),
        ),
        (None, f"{generate_text(25, 50_000)} {' '.join(BENCHMARK_ITEMS[0])}"),
    ]
    edge_case_items = [
        (50, None),
        (51, ""),
        (52, "ba ke"),
        (1, " ".join(BENCHMARK_ITEMS[1])),
        (None, generate_text(9010, 30)),
    ]
    docs_df = documents(spark, exact_copies + rows + make_edge_case_rows())
    expected = [
        *zip(BENCHMARK_ITEMS, BENCHMARK_ITEMS),
        (20, 3),
        (21, 8),
        (22, 9),
        (26, 11),
        (None, 0),
        (9010, None),
    ]
    leaks_df = with_leaks(
        docs_df,
        make_benchmark_df(spark, edge_case_items),
        DecontaminationConfig(block_bytes=2000),
    )
    assert count_leaked_items(leaks_df) == Counter(expected)


def test_detects_verbatim_leaks_regardless_of_cosine_similarity(spark):
    short_item = generate_words(8000, 8)
    quote = BENCHMARK_ITEMS[11][40:53]
    rows = [
        (1, make_document_containing(1, quote)),
        (2, make_document_containing(2, short_item)),
        (3, make_document_containing(3, quote[:-1])),
    ]
    rows += [(4, " ".join(quote[:9])), (5, " ".join(quote[9:])), (6, " ".join(quote))]
    benchmark_df = make_benchmark_df(
        spark, [(50, " ".join(short_item)), (51, make_document_containing(51, quote))]
    )
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    leaks_df = with_leaks(
        docs_df, benchmark_df, DecontaminationConfig(candidate_share=100)
    )
    assert count_leaked_items(leaks_df) == Counter(
        [(1, 11), (1, 51), (2, 50), (6, 11), (6, 51)]
    )


def test_detects_all_short_quotes_in_realistic_text(spark, sample_dir):
    # These documents are synthetic: benchmark excerpts are injected into the sample texts.
    base_docs = [
        text.split() for (text,) in read_table_rows(sample_dir, "documents", "text")
    ]
    base_docs, rows, injected_sizes = (
        [base_doc for base_doc in base_docs if len(base_doc) >= 100],
        [],
        {},
    )
    for item_id, item in read_table_rows(sample_dir, "benchmark", "item_id", "text"):
        for size in range(13, min(len(item.split()), 20) + 1):
            base_doc, insert_pos = (
                base_docs[len(rows) % len(base_docs)],
                30 + len(rows) % 37,
            )
            quote = item.split()[len(rows) % (len(item.split()) - size + 1) :][:size]
            injected_sizes[len(rows), item_id] = size
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [*base_doc[:insert_pos], *quote, *base_doc[insert_pos:200]]
                    ),
                )
            )
    benchmark_df = queries.read_table(spark, sample_dir, "benchmark")
    detected = count_leaked_items(with_leaks(documents(spark, rows), benchmark_df))
    missed = Counter(
        size for pair, size in injected_sizes.items() if pair not in detected
    )
    assert (
        injected_sizes and not missed
    ), f"missed {missed} of {Counter(injected_sizes.values())}"


def test_searches_each_block_and_destroys_its_broadcast(spark, monkeypatch):
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast, "destroy", lambda self: destroy_calls.append(original_destroy(self))
    )
    docs_df = documents(
        spark,
        [
            (item_id, make_document_containing(item_id, item))
            for item_id, item in BENCHMARK_ITEMS.items()
        ],
    )
    leaks_df = with_leaks(
        docs_df, make_benchmark_df(spark), DecontaminationConfig(block_bytes=1200)
    )
    assert len(destroy_calls) == 2 and leaks_df.columns == [*docs_df.columns, "leaks"]
    assert count_leaked_items(leaks_df) == Counter(
        zip(BENCHMARK_ITEMS, BENCHMARK_ITEMS)
    )


def test_matching_answer_confirms_paraphrased_leak(spark):
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(BENCHMARK_ITEMS[9]), "Forty-two")], ["item_id", "text", "answer"]
    )
    paraphrase = perturb_item(BENCHMARK_ITEMS[9], ".x.x.")
    docs_df = documents(
        spark,
        [
            (1, make_document_containing(1, [*paraphrase, "forty two"])),
            (2, make_document_containing(2, paraphrase)),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and {
        row.doc_id for row in clean_df.collect()
    } == {2, 3}


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50))]], ids=["no documents", "documents"]
)
def test_empty_benchmark_drops_no_documents(spark, rows):
    clean_df = drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark).limit(0)
    )
    assert clean_df.select("doc_id", "text").collect() == rows


def test_query_reports_exactly_the_quoted_items(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = {
        doc_id: sorted(item_id for item_id, item in items if item in text)
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected
    assert (
        sum(row.contaminated for row in actual) == sum(map(bool, expected.values())) > 0
    )
