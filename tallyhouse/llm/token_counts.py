"""Count byte-level BPE tokens without producing token ids.

A word's symbols form a linked list, and a heap orders adjacent pairs by merge rank. Each merge
removes one symbol, so a word's token count is its length in bytes minus the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.memo import MemoCache
from tallyhouse.llm.tables import sanitize_text
from tallyhouse.llm.tasks import CachedBroadcast, map_texts
from tallyhouse.llm.tokenizing import TextSplitter, load_tokenizer

_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def with_token_counts(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    A special token that appears in a text counts as one token. Null or empty texts have zero tokens.
    No shuffle is needed. Raises ``ValueError`` if the file is not a plain byte-level BPE tokenizer.
    """
    counter = CachedBroadcast(documents_df.sparkSession, TokenCounter(tokenizer_file))
    counts = map_texts(
        lambda texts: pa.array(counter.value(texts)), "long", sanitize_text()
    )
    return documents_df.withColumn("n_tokens", counts)


class TokenCounter:
    """Counts the tokens in each text, using the ``tokenizers`` library only for pre-tokenization."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._ranks = {
            tuple(pair): rank for rank, pair in enumerate(config["model"]["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._splitter = tokenizer.pre_tokenizer
        self._fragments = TextSplitter(tokenizer)
        self._counts = MemoCache(pa.int64())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        fragments = self._fragments(texts)
        return fragments.totals(
            self._counts(fragments.distinct, self._count_new).to_numpy()
        )

    def _count_new(self, fragments: list[str]) -> list[int]:
        counts = []
        for fragment in fragments:
            parts = self._added.split(fragment)
            count = len(parts) - 1
            for part in parts:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    count += len(word) - count_merges(word, self._ranks)
            counts.append(count)
        return counts


def count_merges(word: str, merge_ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in ``word``, merging the lowest-ranked pair first (leftmost on ties)."""
    get_rank = merge_ranks.get
    # The empty string is the sentinel at both ends of the list and the tombstone for removed symbols.
    symbols = [*word, ""]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 2))
    heap = [
        (rank, left, word[left], word[left + 1])
        for left, rank in enumerate(map(get_rank, zip(word, word[1:])))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, left_symbol, right_symbol = heappop(heap)
        right = next_index[left]
        if symbols[left] != left_symbol or symbols[right] != right_symbol:
            continue
        merged = symbols[left] = left_symbol + right_symbol
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        num_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor, symbols[predecessor], merged))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left, merged, symbols[successor]))
    return num_merges


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and not any(map(model.get, _UNSUPPORTED_BPE_OPTIONS))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
