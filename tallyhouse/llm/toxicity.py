"""Toxicity scoring with a string-kernel support vector machine (SVM).

Training uses multiple-instance learning: every term in a clean sentence is a negative example,
and a toxic sentence is represented by its *witnesses*, the terms that explain its label. A text's
score is the maximum over its terms, so a single insult is not diluted in a long document. The
string kernel matches misspelled, padded and spaced-out variants of known insults.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.memo import MemoCache
from tallyhouse.llm.string_kernel import KernelMachine, Landmarks
from tallyhouse.llm.tables import stored_briefly, sanitize_text
from tallyhouse.llm.tasks import CachedBroadcast, map_texts
from tallyhouse.llm.words import (
    EncodedWords,
    offsets_to_run_ids,
    split_words,
    find_true_runs,
)
from tallyhouse.operators.joins import lookup

_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")
_LONGEST_TERM, _TERM_STRIDE = 16, 6
_MIN_SPACED_LETTERS = 3
# Never occurs in a term, so it serves as a placeholder for any character inserted into an insult.
_FILLER = "*"
# Assumed rate of clean labels on sentences containing an insult, relative to any other term.
_LABEL_NOISE = 0.05
_MINING_PASSES = 3
_LOGISTIC_SLOPE = 4.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Training hyperparameters.

    At most ``max_examples`` labelled texts are sampled by hash. Training uses all their witness
    terms, plus ``negatives_per_pass`` clean terms per pass: the most frequent in the first pass,
    and hard negatives in later ones.
    """

    max_examples: int = 30_000
    negatives_per_pass: int = 3000
    landmarks: int = 800
    decay: float = 0.7
    cost: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. ``machine`` is None if training found no witness terms."""

    machine: KernelMachine | None

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1. It is 0 if no SVM was fitted or the text has no terms."""
        return documents.withColumn("score", self._score(documents))

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below the threshold."""
        return documents.filter(self._score(documents) < threshold)

    def _score(self, documents: DataFrame) -> Column:
        if self.machine is None:
            return F.lit(0.0)
        scorer = CachedBroadcast(documents.sparkSession, _Scorer(self.machine))
        return map_texts(
            lambda texts: pa.array(scorer.value(texts)), "double", sanitize_text()
        )


def fit_toxicity(
    examples: DataFrame, rules: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (1 or 0), skipping rows with a null in either.

    Each sentence inherits its text's label, but only sentences containing a witness are treated
    as toxic. Sentences shared by multiple texts are deduplicated per label.
    """
    labelled = examples.dropna(subset=["text", "toxic"]).select(
        sanitize_text().alias("text"), (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sample = hash_sample(labelled, F.xxhash64("text"), rules.max_examples)
    sentences = sample.select(
        F.xxhash64("text").alias("source"),
        "toxic",
        F.explode(F.split("text", _SENTENCE_BREAK_PATTERN)).alias("sentence"),
    )
    terms = F.array_distinct(
        map_texts(_extract_term_lists, "array<string>", F.col("sentence"))
    )
    deduplicated = sentences.groupBy("sentence", "toxic").agg(
        F.min("source").alias("source")
    )
    with stored_briefly(
        deduplicated.select("source", "toxic", terms.alias("terms"))
    ) as bags:
        instances = bags.select("source", "toxic", F.explode("terms").alias("term"))
        is_toxic = F.col("toxic")
        agg_exprs = F.count_if(is_toxic).alias("in_toxic"), F.count_if(~is_toxic).alias(
            "in_clean"
        )
        with stored_briefly(instances.groupBy("term").agg(*agg_exprs)) as term_counts:
            witnesses = _select_witness_terms(instances.filter("toxic"), term_counts)
            clean_terms = term_counts.filter("in_clean > in_toxic").select(
                "term", "in_clean"
            )
            return ToxicityModel(
                _train_with_hard_negatives(witnesses, clean_terms, rules)
                if witnesses
                else None
            )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text`` and ``toxic`` for up to ``max_examples`` ids; label conflicts resolve to 1.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the documents.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    matched = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .drop("doc_id")
    )


def hash_sample(df: DataFrame, digest: Column, size: int) -> DataFrame:
    """Return the rows with one of the ``size`` lowest digests, without repartitioning them."""
    lowest_digests = (
        df.select(digest.alias("digest")).distinct().orderBy("digest").limit(size)
    )
    return df.filter(digest <= F.lit(lowest_digests.agg(F.max("digest")).first()[0]))


def _select_witness_terms(
    instances: DataFrame, term_counts: DataFrame
) -> dict[str, int]:
    """Map each witness term to the number of toxic texts containing it, most frequent first.

    A term's evidence is the log-likelihood ratio of its labels under the toxic and neutral
    hypotheses. It must exceed a multiple-testing threshold, which is relaxed if all terms are weak.
    """
    n_toxic, n_clean, n_terms = term_counts.agg(
        F.sum("in_toxic"), F.sum("in_clean"), F.count("*")
    ).first()
    if not n_toxic or not n_clean:
        return {}
    toxic_rate = n_toxic / (n_toxic + n_clean)
    toxic_log_ratio = math.log((1 - _LABEL_NOISE * (1 - toxic_rate)) / toxic_rate)
    evidence = F.col("in_toxic") * toxic_log_ratio + F.col("in_clean") * math.log(
        _LABEL_NOISE
    )
    scored = term_counts.filter("in_toxic > in_clean").select(
        "term", evidence.alias("evidence")
    )
    max_evidence = scored.agg(F.max("evidence")).first()[0] or 0
    candidates = scored.filter(
        F.col("evidence") > max(min(math.log(n_terms), max_evidence / 2), 0)
    )

    matches = (
        lookup(instances, candidates, ["term"]).select("source", "term").distinct()
    )
    return dict(
        matches.groupBy("term").count().orderBy(F.desc("count"), "term").collect()
    )


def _train_with_hard_negatives(
    witnesses: dict[str, int], clean_terms: DataFrame, rules: ToxicityConfig
) -> KernelMachine:
    """Fit the SVM, then repeatedly mine clean terms that violate the margin in Spark and refit."""
    positives = {
        term: math.log2(1 + text_count) for term, text_count in witnesses.items()
    }
    for term in witnesses:
        padded = (f"{term[:i]}{_FILLER}{term[i:]}" for i in range(1, len(term)))
        positives |= dict.fromkeys(padded, positives[term] / len(term))

    def fit(negatives: dict[str, int]) -> KernelMachine:
        toxic_terms = list(witnesses)[: rules.landmarks // 2]
        landmarks = Landmarks(
            [*toxic_terms, *negatives][: rules.landmarks], rules.decay
        )
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        weights = np.array(
            [*positives.values(), *(math.log2(1 + n) for n in negatives.values())]
        )
        return landmarks.fit([*positives, *negatives], labels, rules.cost * weights)

    def collect_top_terms(terms: DataFrame, sort_column: str) -> dict[str, int]:
        top = terms.orderBy(F.desc(sort_column), "term").limit(rules.negatives_per_pass)
        return dict(top.select("term", "in_clean").collect())

    negatives = collect_top_terms(clean_terms, "in_clean")
    svm = fit(negatives)
    for _ in range(_MINING_PASSES):
        hard_negatives = collect_top_terms(
            _with_margins(clean_terms, svm).filter("margin > -1"), "margin"
        )
        if hard_negatives.keys() <= negatives.keys():
            break
        negatives |= hard_negatives
        hardest_first = np.argsort(
            -svm.margins(terms := list(negatives)), kind="stable"
        )
        svm = fit({terms[i]: negatives[terms[i]] for i in hardest_first})
    return svm


def _with_margins(terms: DataFrame, svm: KernelMachine) -> DataFrame:
    def compute_margins(batch: pa.Array) -> pa.Array:
        return pa.array(svm.margins(batch.to_pylist()))

    return terms.withColumn(
        "margin", map_texts(compute_margins, "double", F.col("term"))
    )


class _Scorer:
    """Scores each text by its maximum term margin, caching margins per word."""

    def __init__(self, machine: KernelMachine):
        self._machine = machine
        self._margins = MemoCache(pa.float64())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        max_margins = np.full(len(texts), -np.inf)
        margins = self._margins(words.distinct, self._margins_of_new).to_numpy()
        np.maximum.at(
            max_margins, offsets_to_run_ids(words.offsets), margins[words.codes]
        )
        return np.exp(-np.logaddexp(0, -_LOGISTIC_SLOPE * max_margins))

    def _margins_of_new(self, words: list[str]) -> np.ndarray:
        indexed_terms = [
            (i, term) for i, word in enumerate(words) for term in _extract_terms(word)
        ]
        max_margins = np.full(len(words), -np.inf)
        if indexed_terms:
            word_indices, terms = zip(*indexed_terms)
            np.maximum.at(
                max_margins, np.array(word_indices), self._machine.margins(terms)
            )
        return max_margins


def _words(texts: pa.Array) -> EncodedWords:
    """Tokenize, lowercase and trim punctuation; add a word for each run of spaced-out letters."""
    words = split_words(texts)
    vocab = pc.ascii_trim(pc.utf8_lower(words.distinct), string.punctuation)
    is_single_char = (pc.utf8_length(vocab).to_numpy() <= 1)[words.codes]
    starts, ends = find_true_runs(
        is_single_char[:-1]
        & is_single_char[1:]
        & (np.diff(offsets_to_run_ids(words.offsets)) == 0)
    )
    long_enough = ends - starts + 1 >= _MIN_SPACED_LETTERS
    starts, ends = starts[long_enough], ends[long_enough]
    runs = (
        vocab.take(words.codes[start : end + 1]) for start, end in zip(starts, ends)
    )
    joined = pa.array(["".join(run.to_pylist()) for run in runs], vocab.type)

    merged = pa.concat_arrays([vocab, joined]).dictionary_encode()
    codes = np.insert(words.codes, starts, len(vocab) + np.arange(len(joined)))
    offsets = words.offsets + np.searchsorted(starts, words.offsets)
    return EncodedWords(merged.dictionary, merged.indices.to_numpy()[codes], offsets)


def _extract_terms(word: str) -> list[str]:
    """Return the alphanumeric parts and their concatenation, as overlapping windows if too long."""
    if len(word) <= _LONGEST_TERM and word.isalnum():
        return [word]
    parts = _ALPHANUMERIC_PATTERN.findall(word)
    return [
        part[start : start + _LONGEST_TERM]
        for part in {*parts, "".join(parts)} - {""}
        for start in range(
            0, max(len(part) - _LONGEST_TERM, 0) + _TERM_STRIDE, _TERM_STRIDE
        )
    ]


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    term_lists = pa.array(
        map(_extract_terms, words.strings()), pa.list_(pa.string())
    ).take(words.codes)
    return pa.ListArray.from_arrays(
        term_lists.offsets.take(words.offsets), term_lists.values
    )
