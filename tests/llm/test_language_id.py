"""Test language identification on held-out text."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    LanguageFilterConfig,
    fit_language_filters,
    with_language,
)
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Use ten synthetic languages so the bitmask needs more than one byte.
SYLLABLES_BY_LANGUAGE = {
    f"l{index}": " ".join(
        consonant + vowel for consonant in consonants for vowel in "aeio"
    )
    for index, consonants in enumerate(
        "bcd cdf fgh hjk klm mnp prs stv бвг 東京都".split()
    )
}


def make_corpus(first_seed: int, docs_per_language: int, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, syllables=syllables), language)
        for language, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(first_seed, first_seed + docs_per_language)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    mislabelled = [
        (0, generate_text(0, 50, syllables=SYLLABLES_BY_LANGUAGE["l1"]), "l0")
    ]
    rows = (
        make_corpus(0, 10, 100)
        + mislabelled
        + [(1, None, "l0"), (2, "", "silent")]
        + make_edge_case_rows()
    )
    return fit_language_filters(documents(spark, rows))


def test_identifies_language_of_unseen_text(spark, filters):
    assert filters.languages == sorted(SYLLABLES_BY_LANGUAGE)
    predictions = with_language(
        documents(spark, make_corpus(100, 10, 12)), filters
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = with_language(
        documents(spark, make_edge_case_rows()), filters
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(
        make_edge_case_rows()
    )
    for row in predictions:
        assert (row.lang_pred in SYLLABLES_BY_LANGUAGE) == any(
            map(str.isalpha, row.text or "")
        )
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_score_corrects_for_false_positives_in_saturated_filter(spark):
    rows = [(0, generate_text(0, 3000), "crowded")]
    filters = fit_language_filters(
        documents(spark, rows), LanguageFilterConfig(slot_bits=10)
    )
    cjk_chars = " ".join(map(chr, range(0x4E00, 0x5E00)))
    unseen_language_df = documents(
        spark, [(1, generate_text(1, 3000, syllables=cjk_chars))]
    )
    assert filters.false_positive_rates[0] > 0.4
    assert with_language(unseen_language_df, filters).first().score < 0.1


def test_handles_empty_input(spark, filters):
    assert with_language(documents(spark, []), filters).collect() == []
    empty_filters = fit_language_filters(documents(spark, []))
    predictions_df = with_language(
        documents(spark, [(1, "words"), (2, None)]), empty_filters
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0.0)] * 2


def test_query_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    languages = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in languages
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
