"""Test token counts, sequence packing and token shards against the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.memo import MemoCache
from tallyhouse.llm.packing import (
    assemble_sequences,
    chunk_documents,
    fill_bins,
    pack_chunks,
)
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyhouse.llm.token_counts import TokenCounter, with_token_counts
from tallyhouse.llm.token_shards import write_token_shards
from tallyhouse.llm.tokenizing import Encoder, resolve_tokenizer_path, with_token_ids
from tallyhouse.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé×÷.,' \n\t\r1<Σ\u0301\u00a0\u2003\x85\x1c東",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoders() -> dict[str, Encoder]:
    return {
        name: Encoder(resolve_tokenizer_path(name), 7)
        for name in (WORD_TOKENIZER, BYTE_TOKENIZER)
    }


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_token_ids_and_counts_match_reference(counter, encoders, texts):
    array = pa.array(texts, pa.string())
    assert counter(array).tolist() == [
        len(reference_token_ids(text, BYTE_TOKENIZER)) for text in texts
    ]
    for name, encoder in encoders.items():
        ids, offsets = encoder(array)
        ids_per_text = [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
        ]
        assert ids_per_text == [reference_token_ids(text, name) + [7] for text in texts]


def test_encoder_falls_back_to_whole_texts_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids, _ = Encoder(path, 0)(pa.array(["one, two.\nthree"]))
    assert ids.tolist() == tokenizer.encode("one, two.\nthree").ids + [0]


def test_token_counter_requires_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path(WORD_TOKENIZER))


def test_memo_cache_returns_correct_values_after_eviction():
    cache_misses = []
    memo = MemoCache(pa.int64(), capacity=200)
    for keys in (["a", "bb"], ["a"], list(map(str, range(50))), ["49", "a"]):
        lengths = memo(
            pa.array(keys),
            lambda missing_keys: cache_misses.extend(missing_keys)
            or map(len, missing_keys),
        )
        assert lengths.to_pylist() == list(map(len, keys))
    assert (cache_misses.count("a"), cache_misses.count("49")) == (1, 2)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_counts_match_reference_on_edge_cases(spark, rows):
    counts_df = with_token_counts(
        documents(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    expected = [
        (doc_id, len(reference_token_ids(text, BYTE_TOKENIZER)))
        for doc_id, text in rows
    ]
    assert Counter(counts_df.select("doc_id", "n_tokens").collect()) == Counter(
        expected
    )


def test_token_count_query_matches_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    sizes = [
        (i, len(text.encode()), len(reference_token_ids(text, BYTE_TOKENIZER)))
        for i, text in rows
    ]
    expected = [(*size, size[2] > 512) for size in sizes]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_is_optimally_filled_given_longest_remaining_item(lengths):
    remaining = sorted(lengths)
    for indices in fill_bins(lengths, 30):
        subset_sums = {
            sum(subset)
            for n in range(len(remaining))
            for subset in combinations(remaining[:-1], n)
        }
        best_fill = max(
            total + remaining[-1]
            for total in subset_sums
            if total + remaining[-1] <= 30
        )
        assert sum(lengths[i] for i in indices) == best_fill
        for i in indices:
            remaining.remove(lengths[i])
    assert not remaining


@pytest.mark.parametrize("length", [None, 0, 31])
def test_fill_bins_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="between 1 and 30"):
        list(fill_bins([5, length], 30))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + [(1, "same")] * 300, []], ids=["odd", "empty"]
)
def test_packed_sequences_contain_each_chunk_once(spark, rows):
    tokenized_df = with_token_ids(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    packed_df = pack_chunks(chunk_documents(tokenized_df, 256), 256, pool_size=400)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            chunk.doc_id,
            chunk.piece,
            chunk.start,
            sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length],
        )
        for chunk in packed_df.collect()
    ]
    doc_tokens = [(doc_id, reference_token_ids(text) + [1]) for doc_id, text in rows]
    expected = [
        (doc_id, start // 256, start, pack_token_ids(ids[start : start + 256]))
        for doc_id, ids in doc_tokens
        for start in range(0, len(ids), 256)
    ]
    assert Counter(actual) == Counter(expected)
    assert sum(map(len, sequences.values())) == 4 * sum(
        len(ids) for _, ids in doc_tokens
    )
    assert all(len(ids) <= 4 * 256 for ids in sequences.values())


def test_packing_query_is_contiguous_and_near_optimal(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    ids = {doc_id: reference_token_ids(text) + [1] for doc_id, text in rows}
    sequence_lengths = defaultdict(int)
    for chunk in (
        queries.packed_sequences(spark, sample_dir).orderBy("offset").collect()
    ):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[chunk.doc_id][chunk.start : chunk.start + 4096])
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) <= 4096
    )
    assert len(sequence_lengths) <= 1.01 * total_tokens / 4096 + 1


@pytest.mark.parametrize(
    ("size", "top"), [(1, 1), (512, 2), (1023, 256), (5000, 70_000)]
)
def test_wavelet_matrix_queries_match_source_array(size, top):
    ids = np.random.default_rng(size).zipf(1.2, size) % top
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in [*np.unique(ids)[::40], top]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == np.count_nonzero(ids == token)


def test_shards_round_trip_and_support_lookups_on_edge_cases(spark, tmp_path):
    rows = make_edge_case_rows() + [(i, generate_text(i, 200)) for i in range(40)]
    path = tmp_path / "tokens"
    shards = write_token_shards(
        documents(spark, rows),
        str(path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        4000,
    )
    actual = shards.documents().orderBy("start").collect()
    expected = [
        (doc_id, pack_token_ids(reference_token_ids(text) + [2]))
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        i for i, _ in rows if i is not None
    ) + [None] * 2
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    corpus = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    files = list(Path(path, "shards").glob("*.parquet"))
    assert len(files) > 4 and sum(file.stat().st_size for file in files) < 2 * len(
        corpus
    )
    positions = range(0, len(corpus), 997)
    assert dict(shards.tokens_at([*positions, -1, len(corpus)]).collect()) == {
        p: corpus[p] for p in positions
    }
    tokens = [2, corpus[5], 60_000]
    assert dict(shards.counts(tokens).collect()) == {
        token: corpus.count(token) for token in tokens
    }
    eos_occurrences = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in actual
    ]
    assert sorted(shards.occurrences(2).collect()) == eos_occurrences


def test_empty_input_produces_no_shards(spark, tmp_path):
    path = str(tmp_path / "tokens")
    shards = write_token_shards(
        documents(spark, []), path, resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert shards.documents().collect() == []


def test_shard_query_matches_reference(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = reference_token_ids(text) + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert (
        sorted(queries.token_shard_round_trip(spark, sample_dir).collect()) == expected
    )
