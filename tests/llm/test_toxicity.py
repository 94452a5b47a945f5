"""Test the string kernel against its definition and the toxicity classifier on held-out texts."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.string_kernel import Landmarks
from tallyhouse.llm.toxicity import ToxicityConfig, fit_toxicity, sample_labelled_texts
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# The insulting sentences and their obfuscated spellings are synthetic test data.
INSULTS = ["idiot", "stupid", "pathetic", "worthless"]
OBFUSCATED_INSULTS = [
    "IDIOT!",
    "stuupid",
    "pathextic",
    "w.o.r.t.h.l.e.s.s",
    "s t u p i d",
    "id*iot",
    "you,idiot",
]


def reference_kernel(left_word: str, right_word: str, decay: float) -> float:
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[i] for i in indices)] += decay ** (
                indices[-1] - indices[0] + 1
            )
        return weights

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    left = extract_features(left_word)
    right = extract_features(right_word)
    return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_text(i, 12), 0) for i in range(400)]
    toxic = [
        (f"{generate_text(-n, 6)} {INSULTS[n % 4]} {generate_text(n + 500, 6)}", 1)
        for n in range(60)
    ]
    rows = [
        *clean,
        *toxic,
        (None, 1),
        ("", 1),
        ("idiot", None),
        (generate_text(999, 12), 1),
    ]
    return fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_kernel_matches_reference():
    strings = ["a", "idiot", "idi0ot", "banana", "aaaaaa", "東京タワー", "subsequences"]
    expected = [
        [reference_kernel(word, landmark, 0.6) for landmark in strings[1:]]
        for word in strings
    ]
    assert Landmarks(strings[1:], 0.6).kernel(strings) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_svm_is_exact_when_all_strings_are_landmarks():
    strings = ["idiot", "moron", "idiom", "melon", "radio"]
    labels = np.array([1.0, 1, -1, -1, -1])
    landmarks = Landmarks(strings, 0.7)
    svm = landmarks.fit(strings, labels, np.full(5, 3.0))
    dual_coefs = 3.0 * labels * np.maximum(1 - labels * svm.margins(strings), 0)
    unseen = ["idiots", "lemon"]
    assert svm.margins(unseen) == pytest.approx(
        landmarks.kernel(unseen) @ dual_coefs + svm.bias, abs=1e-3
    )


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    toxic = [
        (i, f"{generate_text(i, 5000)} {word}")
        for i, word in enumerate(OBFUSCATED_INSULTS)
    ]
    clean = [(100 + i, generate_text(2000 + i, 300)) for i in range(30)]
    filtered_df = model.drop_toxic(documents(spark, toxic + clean), 0.7)
    assert sorted(filtered_df.select("doc_id", "text").collect()) == clean
    assert filtered_df.first().score == "extra"


def test_learns_rare_insult_that_only_cooccurs_with_common_insults(spark):
    # These insulting texts are synthetic test data.
    clean = [(generate_text(i, 12), 0) for i in range(400)]
    common = [(f"{generate_text(500 + n, 6)} {INSULTS[n % 3]}", 1) for n in range(45)]
    cooccurring = [
        (f"{generate_text(600 + n, 6)} {' '.join(INSULTS[:3])} scumbag", 1)
        for n in range(12)
    ]
    model = fit_toxicity(
        spark.createDataFrame(clean + common + cooccurring, "text string, toxic int")
    )
    docs_df = documents(
        spark, [(1, f"{generate_text(1, 12)} scumbag"), (2, generate_text(2, 12))]
    )
    assert [row.doc_id for row in model.drop_toxic(docs_df, 0.7).collect()] == [2]


def test_edge_cases_are_non_toxic_and_blank_texts_score_zero(spark, model):
    scored = model.with_scores(documents(spark, make_edge_case_rows())).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(
        make_edge_case_rows()
    )
    assert all(
        0 < row.score < 0.7 if (row.text or "").strip() else row.score == 0
        for row in scored
    )
    assert model.with_scores(documents(spark, [])).collect() == []


def test_spaced_letters_are_not_merged_across_documents(spark, model):
    rows = [(1, "bake i d i"), (2, "o t bake"), (3, "i d i o t")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [row.doc_id for row in model.drop_toxic(docs_df, 0.7).collect()] == [1, 2]


@pytest.mark.parametrize(
    "rows", [[], [("fine", 0)], [("idiot", 1)]], ids=["none", "clean", "toxic"]
)
def test_scores_zero_unless_trained_on_both_classes(spark, rows):
    model = fit_toxicity(
        spark.createDataFrame(rows, "text string, toxic int"), ToxicityConfig()
    )
    assert model.with_scores(documents(spark, [(1, "idiot")])).first().score == 0


def test_sampling_handles_duplicate_and_null_labels(spark):
    labels = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (4, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert sorted(sample_labelled_texts(docs_df, labels, 2).collect()) == [
        ("a", 1),
        ("c", 0),
    ]


def test_toxicity_query_detects_held_out_insults(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    languages = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    assert {i: row.held_out for i, row in scored.items()} == {
        i: assign_fold(i, 3) == 1 for i in languages
    }
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels", "doc_id", "toxic")
        if assign_fold(row[0], 3) == 1
    ]
    # Non-English insults are missed here: they have too many spelling variants for so few labels.
    assert np.mean([scored[i].predicted for i, toxic in labels if toxic]) >= 0.75
    assert (
        np.mean(
            [
                scored[i].predicted
                for i, toxic in labels
                if toxic and languages[i] == "en"
            ]
        )
        >= 0.9
    )
    assert np.mean([scored[i].predicted for i, toxic in labels if not toxic]) <= 0.02
