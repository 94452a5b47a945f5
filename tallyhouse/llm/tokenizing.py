"""Tokenize texts with a ``tokenizers`` file, encoding each distinct text fragment only once."""

import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.memo import MemoCache
from tallyhouse.llm.tables import sanitize_text
from tallyhouse.llm.tasks import CachedBroadcast, map_texts
from tallyhouse.llm.words import EncodedWords, to_binary_array, raw_bytes

ID_BYTES = 4

_CACHE_BLOCK_BYTES = 2**16
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  a naïve test, isn't it...\n\n No.\té, ×. 1,250.5 e.g. \u00a0 x.\n東京 (end). "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class TextSplitter:
    """Splits texts into fragments at boundaries that no token of a word-splitting tokenizer spans.

    Texts are split before a word's leading space, before a period or comma that follows a Latin
    letter, and around a single newline. Splitting is disabled if it changes how the tokenizer
    encodes a probe text, or if it could break up an added token.
    """

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._unsafe_leads = {
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        }
        self._can_cut = True
        probe_text = _PROBE_TEXT + "".join(
            f"a{token}  {token} b" for token in added_tokens
        )
        fragments = self(pa.array([probe_text]))
        fragment_texts = fragments.distinct.take(fragments.codes).to_pylist()
        token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (probe_text, *fragment_texts)
        ]
        self._can_cut = token_ids[0] == sum(token_ids[1:], [])

    def __call__(self, texts: pa.Array) -> EncodedWords:
        data, offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(
            0, len(data) - 2 if self._can_cut else 0, _CACHE_BLOCK_BYTES
        ):
            block = slice(start, min(start + _CACHE_BLOCK_BYTES + 2, len(data)))
            self._mark(data[block], is_boundary[block])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        return EncodedWords(
            distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def _mark(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        prev_bytes = data[:-2]
        curr_bytes = data[1:-1]
        next_bytes = data[2:]
        precedes_word = next_bytes > ord(" ")
        for lead_byte in self._unsafe_leads:
            precedes_word &= next_bytes != lead_byte
        follows_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
        # Characters with lead byte 0xC3 are Latin-1 letters, except for U+00D7 and U+00F7.
        follows_letter[1:] |= (data[:-3] == 0xC3) & (prev_bytes[1:] | 0x20 != 0xB7)
        ends_line = (curr_bytes == ord("\n")) & (
            follows_letter | (prev_bytes == ord("."))
        )
        is_boundary[1:-1] |= (curr_bytes == ord(" ")) & precedes_word
        is_boundary[1:-1] |= (
            follows_letter & ((curr_bytes == ord(".")) | (curr_bytes == ord(",")))
            | ends_line
        )
        is_boundary[2:] |= ends_line & precedes_word


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts as ``tokenizers`` does without adding special tokens, then appends ``eos_id``.

    The library spends most of its time on normalization and pre-tokenization. If those steps map a
    word of Latin letters character by character, such words are converted with a translation table
    and passed directly to the tokenizer's model.
    """

    def __init__(self, path: str, eos_id: int):
        self._tokenizer = load_tokenizer(path)
        self._end_id = eos_id
        self._fragments = TextSplitter(self._tokenizer)
        self._ids = MemoCache(pa.binary())
        char_map = {
            ord(letter): "".join(self._prepared(letter)) for letter in f" {_LETTERS}"
        }
        probe_words = f" {_LETTERS}", _LETTERS[::-1]
        is_per_char = all(
            self._prepared(word) == [word.translate(char_map)] for word in probe_words
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_added_words = any(
            _PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added_tokens
        )
        self._respelling = char_map if is_per_char and not has_added_words else None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        fragments = self._fragments(texts)
        packed_ids = self._ids(fragments.distinct, self._encode_new)
        encoded = pa.concat_arrays([packed_ids, pa.array([_pack_ids([self._end_id])])])
        codes = np.insert(fragments.codes, fragments.offsets[1:], len(encoded) - 1)
        data, byte_offsets = raw_bytes(encoded.take(codes))
        return (
            data.view("<u4"),
            byte_offsets[fragments.offsets + np.arange(len(fragments.offsets))]
            // ID_BYTES,
        )

    def _prepared(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_new(self, fragments: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._respelling
        for fragment in fragments:
            if char_map and _PLAIN_WORD_PATTERN.fullmatch(fragment):
                yield _pack_ids(
                    [token.id for token in tokenize(fragment.translate(char_map))]
                )
            else:
                yield _pack_ids(
                    self._tokenizer.encode(fragment, add_special_tokens=False).ids
                )


def _pack_ids(token_ids: list[int]) -> bytes:
    return array("I", token_ids).tobytes()


def with_token_ids(
    documents_df: DataFrame, tokenizer_file: str, eos_id: int
) -> DataFrame:
    """Add ``ids``: each text's token ids followed by ``eos_id``, packed as little-endian uint32.

    The tokenizer file is read on the driver, so executors do not need a copy.
    """
    encoder = CachedBroadcast(
        documents_df.sparkSession, Encoder(tokenizer_file, eos_id)
    )
    token_ids = map_texts(
        lambda texts: to_binary_array(*encoder.value(texts)), "binary", sanitize_text()
    )
    return documents_df.withColumn("ids", token_ids)
