"""Test the suffix tree language model against a dict-based reference and on held-out text."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyhouse.llm import language_model, queries, suffix_tree
from tallyhouse.llm.language_model import LanguageModelConfig, fit_language_model
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    read_table_rows,
    generate_words,
)

RULES = LanguageModelConfig()


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def phrases(seed: int) -> str:
    """Mix random words with phrases whose last word depends on two or three words of context."""
    rng = random.Random(seed)
    choices = ["a x y b", "c x y d", "e z f", "G z h", *generate_words(seed, 4)]
    return " ".join(rng.choices(choices, k=12))


def make_reference_scorer(training_texts: list[str | None]):
    padded_sequences = [(b"", *reference_tokenize(text)) for text in training_texts]
    ngram_counts = Counter(
        seq[pos : pos + n]
        for seq in padded_sequences
        for n in (2, 3, 4)
        for pos in range(len(seq) - n + 1)
    )
    unigram_counts = Counter(token for seq in padded_sequences for token in seq[1:])
    total_tokens = unigram_counts.total()
    next_token_counts = {}
    for ngram, count in ngram_counts.items():
        if count >= RULES.min_count:
            next_token_counts.setdefault(ngram[:-1], {})[ngram[-1]] = count

    @cache
    def probability(context: tuple, token: bytes | None) -> float:
        if not context:
            return (unigram_counts[token] + 1) / (
                total_tokens + len(unigram_counts) + 1
            )
        context_count = ngram_counts[context] or unigram_counts[context[0]]
        prior = probability(context[1:], token)
        if token in next_token_counts[context]:
            return (next_token_counts[context][token] + RULES.prior_weight * prior) / (
                context_count + RULES.prior_weight
            )
        backoff_mass = 1 - sum(
            probability(context[1:], next_token)
            for next_token in next_token_counts[context]
        )
        pruned_count = context_count - sum(next_token_counts[context].values())
        return (
            prior
            / backoff_mass
            * (pruned_count + RULES.prior_weight * backoff_mass)
            / (context_count + RULES.prior_weight)
        )

    def exceeds_gain_threshold(context: tuple) -> bool:
        pruned_count = (ngram_counts[context] or unigram_counts[context[0]]) - sum(
            next_token_counts[context].values()
        )
        token_counts = (next_token_counts[context] | {None: pruned_count}).items()
        gain = sum(
            n * math.log(probability(context, t) / probability(context[1:], t))
            for t, n in token_counts
        )
        return gain > len(next_token_counts[context]) * math.log(total_tokens + 1) / 2

    retained_contexts = {
        context[pos:]
        for context in filter(exceeds_gain_threshold, next_token_counts)
        for pos in range(4)
    } | {()}

    def score(text: str | None) -> tuple:
        sequence = (b"", *reference_tokenize(text))
        base_score = 0
        model_score = 0
        for pos, token in enumerate(sequence[1:], start=1):
            state = max(
                {sequence[max(pos - n, 0) : pos] for n in range(4)} & retained_contexts,
                key=len,
            )
            base_score += math.log10(probability((), token))
            model_score += math.log10(probability(state, token))
        return (
            len(sequence) - 1,
            sum(unigram_counts[token] > 0 for token in sequence[1:]),
            base_score,
            model_score,
        )

    return score


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    short_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 5000]
    return [(doc_id, phrases(doc_id)) for doc_id in range(300)] + short_rows


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, training))


def test_scores_match_reference_on_edge_cases(spark, configure, model, training):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (doc_id, phrases(doc_id)) for doc_id in range(290, 320)
    ] + make_edge_case_rows()
    reference_scorer = make_reference_scorer([text for _, text in training])
    expected = sorted((doc_id or 0, *reference_scorer(text)) for doc_id, text in rows)
    actual = sorted(
        (doc_id or 0, *metrics)
        for doc_id, *metrics in model.score(documents(spark, rows)).collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_next_symbol_probabilities_sum_to_one_and_use_long_contexts(model):
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    unigram_probs = (model.symbol_counts + 1) / smoothed_total

    def get_next_symbol_probs(context: str) -> np.ndarray:
        prefix = [0, *model.symbols.get_indexer(context.split())]
        sequences = (
            np.array([*prefix, symbol]) for symbol in [*range(len(unigram_probs)), -1]
        )
        log_ratios = [
            model.tree.log_ratios(sequence, np.array([0]))[-1] for sequence in sequences
        ]
        return np.append(unigram_probs, 1 - unigram_probs.sum()) * 10 ** np.array(
            log_ratios
        )

    for context in ("", "x", "a x y", "c x y", "g z", "unseen z", "ba ke"):
        assert get_next_symbol_probs(context).sum() == pytest.approx(1)
    b_index = model.symbols.get_loc("b")
    assert (
        get_next_symbol_probs("a x y")[b_index] > 0.95
        and get_next_symbol_probs("c x y")[b_index] < 0.05
    )


@pytest.mark.parametrize("hot", [0, 12])
def test_scores_are_independent_of_broadcast_size(spark, training, hot):
    model = fit_language_model(
        documents(spark, training), LanguageModelConfig(hot_words=hot, hot_nodes=hot)
    )
    assert len(model.symbols) <= hot + 1 < model.nodes.count()
    texts = [*map(phrases, range(280, 320)), None, "unseen"]
    reference_scorer = make_reference_scorer([text for _, text in training])
    actual = sorted(model.score(documents(spark, list(enumerate(texts)))).collect())
    assert np.array(actual)[:, 1:] == pytest.approx(
        np.array([*map(reference_scorer, texts)]), rel=1e-9
    )


def test_retains_rare_context_in_large_corpus(spark):
    filler_df = spark.range(2000).selectExpr("repeat('a ', 10000) AS text")
    rare_phrase_df = spark.range(4).selectExpr("'open sesame' AS text")
    model = fit_language_model(filler_df.union(rare_phrase_df))
    result = model.score(documents(spark, [(1, "open sesame")])).first()
    assert result.score - result.base_score > 9


def test_joins_cold_ngrams_without_explode(spark, model):
    scores_df = model.score(documents(spark, [(1, phrases(1))]))
    assert "Generate" not in scores_df._jdf.queryExecution().executedPlan().toString()


def test_training_scans_input_once_and_avoids_salted_joins(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows_read = spark.sparkContext.accumulator(0)
    plans = []
    original_store = language_model.stored_briefly

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def record_plan_and_store(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_store(df)

    monkeypatch.setattr(language_model, "stored_briefly", record_plan_and_store)
    texts = [f"the w{i % 300} v{i % 300}" for i in range(1500)]
    docs_df = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    model = fit_language_model(
        docs_df.mapInArrow(count_rows, docs_df.schema), LanguageModelConfig(hot_nodes=0)
    )
    assert rows_read.value == len(texts)
    assert plans and not any("_salt" in plan for plan in plans)
    actual = sorted(model.score(docs_df).collect())
    reference_scorer = make_reference_scorer(texts)
    assert np.array(actual)[:, 1:] == pytest.approx(
        np.array([*map(reference_scorer, texts)]), rel=1e-9
    )


def test_candidate_ngrams_require_frequent_sub_ngrams(spark):
    bigrams = suffix_tree.pack_ngrams(np.array([[1, 2], [2, 3]], np.int32)).to_pylist()
    ngram_filter = suffix_tree.NgramFilter(
        spark.createDataFrame(zip(bigrams), "gram binary")
    )
    symbols = np.array([0, *[1, 2, 3, 1, 2, 4, 5] * 20_000, 0], np.int32)
    end_positions = suffix_tree._find_candidate_ends(
        symbols, np.array([0]), 3, ngram_filter
    )
    assert end_positions.tolist() == np.flatnonzero(symbols == 3).tolist()


def test_vocabulary_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        language_model, "value_hashes", lambda values: np.zeros(len(values), np.uint64)
    )
    vocabulary = language_model._Vocabulary(pd.Index(["", "a", "b"], dtype=object))
    assert vocabulary.places(pa.array(["b", "c", "", "a"])).tolist() == [2, -1, 0, 1]


def test_handles_empty_input(spark, model):
    assert model.score(documents(spark, [])).collect() == []
    empty_model = fit_language_model(documents(spark, []))
    assert empty_model.score(documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_text(
    spark, sample_dir
):
    tokens_by_doc = {
        doc_id: reference_tokenize(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    unigram_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id, 7) != 2
        for token in tokens
    )
    total_tokens = unigram_counts.total()
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_doc)
    for row in actual:
        token_counts = np.array(
            [unigram_counts[token] for token in tokens_by_doc[row.doc_id]]
        )
        base_score = np.log10(
            (token_counts + 1) / (total_tokens + len(unigram_counts) + 1)
        ).sum()
        expected = (
            assign_fold(row.doc_id, 7) == 2,
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
        )
        assert row[1:6] == (*expected, pytest.approx(base_score))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
