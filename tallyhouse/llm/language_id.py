"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored
with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages
that contain it. The predicted language is the one with the most hits after correcting for its
filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored_briefly, sanitize_text, with_struct_fields
from tallyhouse.llm.tasks import (
    CachedBroadcast,
    map_texts,
    make_struct_array,
    iter_text_slices,
)
from tallyhouse.llm.words import (
    EncodedWords,
    code_points,
    mixed,
    offsets_to_run_ids,
    split_normalized_words,
    run_sums,
)
from tallyhouse.operators.joins import lookup

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class LanguageFilterConfig:
    """N-gram selection thresholds and Bloom filter sizing.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``,
    which bounds the filter's load, and at least ``min_ratio`` times its relative frequency in any
    other language, which excludes n-grams from quotations and mislabelled documents.
    """

    longest_gram: int = 4
    min_share: float = 1e-5
    min_ratio: float = 0.2
    slot_bits: int = 20
    probes: int = 3


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters; row ``i`` of ``slices`` holds languages ``8i`` to ``8i + 7``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    rules: LanguageFilterConfig

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text."""
        words = split_normalized_words(texts)
        ngrams = list(_grams(words, self.rules.longest_gram))
        ngram_counts = np.maximum(
            words.totals(sum(np.diff(offsets) for _, offsets in ngrams)), 1
        )
        scores = np.full((len(self.languages) + 1, len(texts)), -np.inf)
        for language_idx, fp_rate in enumerate(self.false_positive_rates):
            row, bit = divmod(language_idx, 8)
            if not bit:
                masks = [
                    (self._masks(hashes, row), offsets) for hashes, offsets in ngrams
                ]
            hits = words.totals(
                sum(run_sums(mask >> bit & 1, offsets) for mask, offsets in masks)
            )
            scores[language_idx] = (hits / ngram_counts - fp_rate) / max(
                1 - fp_rate, 1e-9
            )

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores[predictions, np.arange(len(texts))].clip(0, 1),
        )

    def _masks(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return np.bitwise_and.reduce(
            [self.slices[row][slots] for slots in _slots(hashes, self.rules)]
        )


def fit_language_filters(
    documents: DataFrame, rules: LanguageFilterConfig = LanguageFilterConfig()
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``.

    N-gram counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
    The model uses ``2 ** slot_bits`` bits per language, regardless of corpus size.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = _count_ngrams(texts, rules.longest_gram)
                counts = counts.append_column("lang", pa.repeat(language, len(counts)))
                yield from counts.to_batches()

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**rules.slot_bits, bool)
        for slots in _slots(ngrams["gram"].to_numpy().view(np.uint64), rules):
            bits[slots] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    labelled_df = documents.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_partition_ngrams, "gram long, count long, lang string"
    )
    aggregated_df = partial_counts_df.groupBy("gram", "lang").agg(
        F.sum("count").alias("count")
    )
    with (
        stored_briefly(aggregated_df) as counts_df,
        stored_briefly(
            counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
        ) as totals_df,
    ):
        frequency = F.col("count") / F.col("total")
        max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
        meets_threshold = frequency >= F.greatest(
            F.lit(rules.min_share), max_frequency * rules.min_ratio
        )
        selected_df = (
            lookup(counts_df, totals_df, ["lang"])
            .withColumn("belongs", meets_threshold)
            .filter("belongs")
        )
        by_language = selected_df.select("lang", "gram").groupBy("lang")
        bitmaps = by_language.applyInArrow(
            build_bloom_filter, "lang string, bits binary"
        ).collect()
    return _build_bit_sliced_filters(dict(bitmaps), rules)


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its n-gram hit rate corrected for false positives.

    Ties go to the language that sorts first. The result is ``und`` with a score of zero if the text
    is null or has no letters, or if the model has no languages. No shuffle is required.
    """
    filters_bc = CachedBroadcast(documents.sparkSession, filters)
    prediction = map_texts(
        lambda texts: filters_bc.value.identify(texts),
        _PREDICTION_SCHEMA,
        sanitize_text(),
    )
    return with_struct_fields(documents, prediction)


def _build_bit_sliced_filters(
    bitmaps: dict[str, bytes], rules: LanguageFilterConfig
) -> LanguageFilters:
    languages, fp_rates = sorted(bitmaps), []
    slices = np.zeros((-(-len(languages) // 8), 2**rules.slot_bits), np.uint8)
    for language_idx, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(bitmaps[language], np.uint8))
        slices[language_idx // 8] |= bits << language_idx % 8
        fp_rates.append(bits.mean() ** rules.probes)
    return LanguageFilters(languages, slices, np.array(fp_rates), rules)


def _grams(
    words: EncodedWords, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, offsets) for each n-gram length over the space-padded distinct words."""
    codepoints, offsets = code_points([f" {word} " for word in words.strings()])
    remaining_chars = offsets[1:][offsets_to_run_ids(offsets)] - np.arange(
        len(codepoints)
    )
    hashes = codepoints = codepoints.astype(np.uint64)
    is_valid_start = codepoints != ord(" ")
    for length in range(1, max_length + 1):
        starts = np.flatnonzero(is_valid_start)
        yield hashes[starts], np.searchsorted(starts, offsets)
        hashes = mixed(hashes[:-1], codepoints[length:])
        is_valid_start = remaining_chars > length


def _count_ngrams(texts: pa.Array, max_length: int) -> pa.Table:
    def sum_counts(table: pa.Table) -> pa.Table:
        sums = table.group_by("gram", use_threads=False).aggregate([("count", "sum")])
        return sums.select(["gram", "count_sum"]).rename_columns(["gram", "count"])

    partial_counts = []
    for text_slice in iter_text_slices(texts):
        words = split_normalized_words(texts[text_slice])
        frequencies = words.frequencies()
        for hashes, offsets in _grams(words, max_length):
            counts = np.repeat(frequencies, np.diff(offsets))
            partial_counts.append(
                sum_counts(pa.table({"gram": hashes.view(np.int64), "count": counts}))
            )
    return sum_counts(pa.concat_tables(partial_counts))


def _slots(hashes: np.ndarray, rules: LanguageFilterConfig) -> Iterator[np.ndarray]:
    state = mixed(hashes, hashes)
    for _ in range(rules.probes):
        state = mixed(state, hashes)
        yield (state >> np.uint64(64 - rules.slot_bits)).view(np.int64)
