"""Tokenization into flat, dictionary-encoded arrays, so each distinct word is processed once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def strings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return run_sums(values[self.codes], self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    encoded = (words.filter(~is_empty) if is_empty.any() else words).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_normalized_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    tokens = split_words(texts)
    lowered = pc.utf8_lower(tokens.distinct)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    spaced = pc.replace_substring_regex(
        lowered.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    parts = split_words(pc.replace_with_mask(lowered, has_non_alnum, spaced))
    code_lists = pa.LargeListArray.from_arrays(parts.offsets, parts.codes).take(
        tokens.codes
    )
    return EncodedWords(
        parts.distinct,
        code_lists.values.to_numpy(),
        code_lists.offsets.to_numpy()[tokens.offsets],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, tokenizing as :func:`split_normalized_words` does.

    Words are hashed directly from the buffer, eight bytes at a time, without materializing strings.
    """
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    data = np.insert(data, np.append(offsets, [len(data)] * 8), ord(" "))
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    in_word = is_letter | is_digit | (data >= 0x80)

    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    characters = pa.array(
        uint64_view[lead_positions] & _LOW_BYTE_MASKS[widths]
    ).dictionary_encode()
    decoded = (
        value.to_bytes(8, "little").decode()[0]
        for value in characters.dictionary.to_pylist()
    )
    is_separator = np.array(
        [unicodedata.category(char)[0] not in "LMN" for char in decoded], bool
    )
    separator_indices = np.flatnonzero(is_separator[characters.indices.to_numpy()])
    in_word[
        concat_ranges(lead_positions[separator_indices], widths[separator_indices])
    ] = False

    starts, stops = find_true_runs(in_word)
    text_starts = offsets + np.arange(len(offsets))
    return _hash_byte_runs(uint64_view, starts, stops - starts), np.searchsorted(
        starts, text_starts
    )


def value_hashes(values: pa.Array) -> np.ndarray:
    """Hash the full contents of each string or binary value."""
    data, offsets = raw_bytes(values)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    return _hash_byte_runs(uint64_view, offsets[:-1], np.diff(offsets))


def _hash_byte_runs(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    long_runs = np.flatnonzero(lengths > 8)
    counts = (lengths[long_runs] - 1) // 8
    run_ids = np.repeat(long_runs, counts)
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    chunk_lengths = np.minimum(lengths[run_ids] - offsets, 8)
    chunks = uint64_view[starts[run_ids] + offsets] & _LOW_BYTE_MASKS[chunk_lengths]
    np.add.at(hashes, run_ids, mixed(mixed(chunks, offsets.view(np.uint64)), chunks))
    return mixed(mixed(hashes, hashes), hashes)


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and the per-string offsets."""
    points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and the per-value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per offset-delimited run of ``data``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each offset-delimited run. Empty runs sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of uint64 values into an order-sensitive 64-bit hash."""
    state = left * np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> np.uint64(29)
    state += right
    return state


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
