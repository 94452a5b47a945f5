"""Score texts with a word-level probabilistic suffix tree trained on a full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The root is
a unigram model with add-one smoothing over *all* words. Contexts are extended one word at a time
while they remain frequent, and are kept only if their predictions differ from their suffix's.

The vocabulary and tree are stored in tables that grow with the corpus. The most frequent (hot) rows
are broadcast. The remaining (cold) rows are joined using lookups packed per block of texts, so
texts are never exploded into one row per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.packed_join import (
    REQUEST_SCHEMA,
    resolve_lookup_requests,
    build_lookup_request,
    with_block_value,
    aggregate_key_counts,
    enumerate_blocks,
    build_sum_slots,
)
from tallyhouse.llm.suffix_tree import (
    BOUNDARY,
    RARE,
    HotTree,
    count_ngrams_by_level,
    build_tree,
    narrow_symbols,
    pack_ngrams,
    unpack,
)
from tallyhouse.llm.tables import stored, stored_briefly, sanitize_text
from tallyhouse.llm.tasks import (
    CachedBroadcast,
    map_texts,
    make_struct_array,
    iter_text_slices,
)
from tallyhouse.llm.words import (
    EncodedWords,
    to_binary_array,
    run_sums,
    split_words,
    value_hashes,
)

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = ""
_ENCODED_SCHEMA = (
    "start long, symbols struct<size: long, planes: binary>, tallies binary"
)
_TOTALS_SCHEMA = "n_tokens long, n_known long, log_counts double, log_ratio double"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Suffix tree hyperparameters and broadcast limits.

    An n-gram must occur at least ``min_count`` times to be included, regardless of corpus size. The
    divergence test uses the Bayesian information criterion scaled by ``strictness``. Up to
    ``hot_words`` words and ``hot_nodes`` nodes are broadcast and the rest are joined; these limits
    do not affect scores.
    """

    max_depth: int = 3
    min_count: int = 4
    prior_weight: float = 8.0
    strictness: float = 1.0
    hot_words: int = 2**18
    hot_nodes: int = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the full word and node tables, plus their hot subsets for broadcasting."""

    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    symbols: pd.Index
    symbol_counts: np.ndarray
    nodes: DataFrame
    tree: HotTree

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Scores are log10 probabilities of the full text: ``base_score`` under the unigram root and
        ``score`` under the tree. Null or empty text is scored as a single end token. A model with
        no training tokens scores zero.
        """
        hot_model_bc = CachedBroadcast(
            documents.sparkSession, (self.tree, self.symbol_counts)
        )
        totals_schema = f"{_doc_id_ddl(documents)}, {_TOTALS_SCHEMA}"
        max_symbol = self.word_counts.agg(F.max("symbol")).first()[0] or 1
        byte_width = math.ceil(max_symbol.bit_length() / 8)
        with stored_briefly(
            _encode_documents(documents, self.symbols).drop("tallies")
        ) as encoded_df:
            partial_scores_df = resolve_lookup_requests(
                encoded_df,
                _build_cold_word_table(self.word_counts, len(self.symbols)),
                lambda block, cold_words: _compute_hot_scores(
                    block, cold_words, *hot_model_bc.value, byte_width
                ),
                f"{totals_schema}, cold binary, {REQUEST_SCHEMA}",
            )
            partial_scores_df = stored(partial_scores_df)

        nodes_df = self.nodes.withColumn("key", self.tree.narrowed_gram(byte_width))
        weights_df = nodes_df.selectExpr("key", "gain + escape AS weight")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = F.col("log_counts") - F.col("n_tokens") * log_total
        return resolve_lookup_requests(
            partial_scores_df, weights_df, _finalize_scores, totals_schema
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            base_score.alias("base_score"),
            (base_score + F.col("log_ratio")).alias("score"),
        )


def fit_language_model(
    documents: DataFrame, rules: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count the tokens in all rows, including duplicates, and build the tree level by level."""
    texts_df = documents.select(F.lit(0).alias("doc_id"), "text")
    with ExitStack() as training_stack, ExitStack() as counting_stack:

        def materialize(rows: DataFrame) -> DataFrame:
            return training_stack.enter_context(stored_briefly(rows))

        # With no hot words yet, each block lists all its words, so the corpus is scanned only once.
        initial_vocab = pd.Index([_END_TOKEN], dtype=object)
        with stored_briefly(_encode_documents(texts_df, initial_vocab)) as encoded_df:
            words_df, symbols, counts = _count_words(encoded_df, rules)
            frequent_df = words_df.where(F.isnotnull("symbol"))
            lookup_df = _build_cold_word_table(frequent_df, len(initial_vocab)).drop(
                "count"
            )
            sequences_df = resolve_lookup_requests(
                encoded_df.drop("tallies"),
                lookup_df,
                _build_sequences,
                "symbols binary",
            )
            sequences_df = counting_stack.enter_context(stored_briefly(sequences_df))
        num_tokens, vocab_size = words_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        ngrams = count_ngrams_by_level(
            sequences_df, rules.max_depth, rules.min_count, num_tokens, materialize
        )
        counting_stack.close()

        root_df = frequent_df.select(
            F.arrow_udf(_symbols_to_unigrams, "binary")("symbol").alias("gram"),
            "count",
            ((F.col("count") + 1) / (num_tokens + vocab_size + 1)).alias("probability"),
        )
        penalty = rules.strictness * math.log10(num_tokens + 1) / 2
        nodes_df = build_tree(
            materialize(root_df), ngrams, rules.prior_weight, penalty, materialize
        )
    tree = HotTree(
        nodes_df, _top_count_predicate(nodes_df, rules.hot_nodes), rules.max_depth
    )
    return LanguageModel(
        words_df, num_tokens, vocab_size, symbols, counts, nodes_df, tree
    )


class _Vocabulary:
    """Hash-based word lookup that avoids creating a Python string for each word."""

    def __init__(self, words: pd.Index):
        self._words = pa.array(words, pa.string())
        hashes, self._firsts = np.unique(value_hashes(self._words), return_index=True)
        self._hashes = pd.Index(hashes)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        indices = self._hashes.get_indexer(value_hashes(words))
        hits = np.flatnonzero(indices >= 0)
        indices[hits] = self._firsts[indices[hits]]
        is_mismatch = pc.not_equal(self._words.take(indices[hits]), words.take(hits))
        if len(collisions := hits[is_mismatch.to_numpy(zero_copy_only=False)]):
            indices[collisions] = (
                pc.index_in(words.take(collisions), self._words)
                .fill_null(-1)
                .to_numpy()
            )
        return indices


def _tokenize(texts: pa.Array) -> EncodedWords:
    return split_words(pc.ascii_lower(texts))


def _count_words(
    encoded_df: DataFrame, rules: LanguageModelConfig
) -> tuple[DataFrame, pd.Index, np.ndarray]:
    """Return the stored ``word``, ``count``, ``symbol`` table, the hot words and their counts."""
    words_df = aggregate_key_counts(encoded_df, "tallies").selectExpr(
        "CAST(key AS string) AS word", "count"
    )
    end_token_df = encoded_df.groupBy(F.lit(_END_TOKEN).alias("word")).count()
    words_df = words_df.sortWithinPartitions(F.desc("count")).unionByName(end_token_df)
    with stored_briefly(
        words_df.withColumn("id", F.monotonically_increasing_id())
    ) as words_df:
        is_hot = _top_count_predicate(words_df, rules.hot_words) & (
            F.col("count") >= rules.min_count
        )
        hot_table = (
            words_df.where(is_hot | (F.col("word") == _END_TOKEN))
            .drop("id")
            .toArrow()
            .sort_by("word")
        )
        symbols = pd.Index(hot_table["word"].to_pylist() or [_END_TOKEN], dtype=object)
        counts = np.array(hot_table["count"].to_pylist() or [0])
        return (
            stored(_with_symbols(words_df, symbols, rules.min_count)),
            symbols,
            counts,
        )


def _top_count_predicate(rows: DataFrame, limit: int) -> Column:
    """Return a predicate with the lowest ``count`` threshold that keeps at most ``limit`` rows."""
    for count, num_rows in sorted(
        rows.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (limit := limit - num_rows) < 0:
            return F.col("count") > count
    return F.lit(True)


def _with_symbols(
    words_df: DataFrame, hot_vocab: pd.Index, min_count: int
) -> DataFrame:
    """Add ``symbol``: the index for hot words, a higher ID for other frequent words, else null."""
    vocab_bc = CachedBroadcast(words_df.sparkSession, _Vocabulary(hot_vocab))
    is_frequent = F.col("count") >= min_count

    def get_hot_symbols(batch: pa.Array) -> pa.Array:
        indices = vocab_bc.value.places(batch)
        return pa.array(indices, mask=indices < 0)

    # Each ID encodes a partition and a rank within it. Interleave partitions to keep symbols small.
    partition_id = F.shiftright("id", 33)
    rank = F.col("id") % 2**33
    max_partition_id, num_ranks = (
        words_df.where(is_frequent).agg(F.max(partition_id), F.max(rank) + 1).first()
    )
    num_partitions = (max_partition_id or 0) + 1
    if len(hot_vocab) + (num_ranks or 0) * num_partitions > 2**31:
        raise OverflowError("too many distinct frequent words for 32-bit symbols")
    cold_symbol = F.when(
        is_frequent, len(hot_vocab) + rank * num_partitions + partition_id
    )
    symbol = F.coalesce(map_texts(get_hot_symbols, "long", F.col("word")), cold_symbol)
    return words_df.select("word", "count", symbol.cast("int").alias("symbol"))


def _symbols_to_unigrams(symbols: pa.Array) -> pa.Array:
    return pack_ngrams(symbols.to_numpy()[None])


def _doc_id_ddl(documents: DataFrame) -> str:
    return f"doc_id {documents.select('doc_id').dtypes[0][1]}"


def _build_cold_word_table(words_df: DataFrame, hot_words: int) -> DataFrame:
    """Build the cold word lookup table, with symbols relative to ``RARE`` so zero means rare."""
    cold_df = words_df.where(F.isnull("symbol") | (F.col("symbol") >= hot_words))
    relative_symbol = F.coalesce(F.col("symbol").cast("long") - RARE, F.lit(0))
    return cold_df.select(
        F.col("word").alias("key"), relative_symbol.alias("above_rare"), "count"
    )


def _encode_documents(documents: DataFrame, hot_vocab: pd.Index) -> DataFrame:
    """Encode documents as blocks of ``symbols``, with a ``start`` offset for each text.

    Each block also includes counts and a lookup request for its cold words.
    """
    vocab_bc = CachedBroadcast(documents.sparkSession, _Vocabulary(hot_vocab))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        )
        for block_id, rows in enumerate_blocks(slices):
            words = _tokenize(rows["text"])
            symbols, starts, cold_indices = _encode_words(words, vocab_bc.value)
            cold_counts = pa.array(
                [words.frequencies()[cold_indices].astype(np.int32).tobytes()]
            )
            rows = pa.record_batch({"doc_id": rows["doc_id"], "start": starts})
            rows = with_block_value(
                with_block_value(rows, "symbols", _compress_symbols(symbols)),
                "tallies",
                cold_counts,
            )
            yield build_lookup_request(
                rows, block_id, words.distinct.take(cold_indices)
            )

    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        encode, f"{_doc_id_ddl(documents)}, {_ENCODED_SCHEMA}, {REQUEST_SCHEMA}"
    )


def _encode_words(
    words: EncodedWords, hot_vocab: _Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return boundary-delimited symbols, text start offsets and cold word indices.

    The nth cold word is encoded as the placeholder ``~n``.
    """
    word_to_symbol = hot_vocab.places(words.distinct).astype(np.int32)
    cold_indices = np.flatnonzero(word_to_symbol < 0)
    word_to_symbol[cold_indices] = ~np.arange(len(cold_indices))
    symbols = np.insert(
        word_to_symbol[words.codes], np.repeat(words.offsets, 2)[1:-1], BOUNDARY
    )
    return (
        symbols,
        words.offsets[:-1] + 2 * np.arange(len(words.offsets) - 1),
        cold_indices,
    )


def _compress_symbols(symbols: np.ndarray) -> pa.Array:
    # High bytes rarely vary, so splitting symbols into byte planes greatly improves compression.
    planes = symbols.view(np.uint8).reshape(-1, symbols.itemsize).T.tobytes()
    return make_struct_array(
        size=[len(planes)], planes=[pa.compress(planes, "zstd", asbytes=True)]
    )


def _decompress_symbols(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's decompressed symbols and text offsets."""
    (packed,) = block["symbols"].drop_null().to_pylist()
    planes = np.frombuffer(
        pa.decompress(packed["planes"], packed["size"], "zstd"), np.uint8
    )
    symbols = (
        np.stack(planes.reshape(np.int32().itemsize, -1), axis=1).view(np.int32).ravel()
    )
    return symbols, np.append(np.sort(block["start"].to_numpy()), len(symbols))


def _fill_cold_symbols(
    symbols: np.ndarray, offsets: np.ndarray, cold_words: np.ndarray
) -> pa.Array:
    """Return each text's packed symbols with the cold word placeholders resolved."""
    resolved = symbols.copy()
    placeholders = np.flatnonzero(symbols < 0)
    resolved[placeholders] = (
        (cold_words[:, 0] + RARE).astype(np.int32).take(~symbols[placeholders])
    )
    return to_binary_array(resolved, offsets)


def _build_sequences(block: pa.Table, cold_words: np.ndarray) -> pa.Table:
    return pa.table(
        {"symbols": _fill_cold_symbols(*_decompress_symbols(block), cold_words)}
    )


def _compute_hot_scores(
    block: pa.Table,
    cold_words: np.ndarray,
    tree: HotTree,
    hot_counts: np.ndarray,
    byte_width: int,
) -> pa.Table:
    """Compute partial scores per text and build a lookup request for the ``cold`` n-grams."""
    symbols, offsets = _decompress_symbols(block)
    # Append cold word counts in reverse so that index ``~n`` selects the nth cold word.
    counts = np.append(hot_counts, cold_words[::-1, 1])
    tokens = np.delete(symbols, offsets[:-1])
    token_offsets = offsets - np.arange(len(offsets))
    partial_scores = tree.partial_scores(
        _fill_cold_symbols(symbols, offsets, cold_words)
    )
    cold_ngrams = partial_scores.field("cold")
    ngrams, slots, terms = build_sum_slots(
        narrow_symbols(cold_ngrams.flatten(), byte_width),
        cold_ngrams.offsets.to_numpy(),
    )
    columns = {
        "doc_id": block["doc_id"]
        .take(pc.sort_indices(block["start"]))
        .combine_chunks(),
        "n_tokens": np.diff(token_offsets),
        "n_known": run_sums((counts > 0)[tokens], token_offsets),
        "log_counts": run_sums(np.log10(counts + 1)[tokens], token_offsets),
        "log_ratio": partial_scores.field("log_ratio"),
        "cold": terms,
    }
    return pa.table(
        build_lookup_request(
            pa.record_batch(columns), block["block"][0].as_py(), ngrams, slots
        )
    )


def _finalize_scores(block: pa.Table, cold_weights: np.ndarray) -> pa.Table:
    slots, offsets = unpack(block["cold"].combine_chunks())
    log_ratios = block["log_ratio"].to_numpy() + run_sums(
        cold_weights[slots, 0], offsets
    )
    totals = block.select(["doc_id", "n_tokens", "n_known", "log_counts"])
    return totals.append_column("log_ratio", pa.array(log_ratios))
