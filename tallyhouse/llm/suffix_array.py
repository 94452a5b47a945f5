"""Suffix array and permuted longest common prefix (LCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). Its two induced sorting passes are
inherently sequential; here each step processes a whole block of already filled slots so that NumPy
can vectorize the work. The LCP computation follows Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

_PENDING = -1
_SHORTEST_LOOK, _LONGEST_LOOK = 512, 32_768


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in the suffix array and their LCP length.

    The smallest suffix is paired with the empty suffix. Symbols are compared only for irreducible
    LCP values, which cannot be derived from the previous position.
    """
    size = len(symbols)
    text = np.append(symbols.astype(np.int32), np.int32(-1))
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.append(np.int32(size), suffix_array[:-1])[:size]
    suffix_pos = np.flatnonzero(np.roll(text, 1)[:size] != text[predecessors - 1])
    starts = suffix_pos
    predecessor_pos = predecessors[suffix_pos].astype(np.intp)
    positions = np.arange(size, dtype=np.int32)
    ends = positions.copy()
    while len(suffix_pos):
        matches = np.flatnonzero(text[suffix_pos] == text[predecessor_pos])
        starts = starts[matches]
        suffix_pos = suffix_pos[matches] + 1
        predecessor_pos = predecessor_pos[matches] + 1
        ends[starts] = suffix_pos
    return predecessors, np.maximum.accumulate(ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    text = text.astype(np.min_scalar_type(text.max()))
    is_s_type = _s_type_mask(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    initial_order = buckets.induce(lms_positions)
    sorted_lms = initial_order.compress(is_lms[initial_order])
    reduced_text = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if reduced_text.max() + 1 < len(reduced_text):
        sorted_lms = lms_positions[_sort_suffixes(reduced_text)]
    return buckets.induce(sorted_lms)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. Positions in a run of equal symbols inherit the type of the last one."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each leftmost S-type (LMS) substring, in text order."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    end_offsets = np.diff(lms_positions, append=lms_positions[-1])[lms_indices]
    equals_previous = np.append(False, end_offsets[1:] == end_offsets[:-1])
    active_pairs = np.flatnonzero(equals_previous)
    offset = 0
    while len(active_pairs):
        is_equal = (
            text[offset:][sorted_lms[active_pairs]]
            == text[offset:][sorted_lms[active_pairs - 1]]
        )
        equals_previous[active_pairs] = is_equal
        active_pairs = active_pairs.compress(
            is_equal & (end_offsets[active_pairs] > offset)
        )
        offset = offset + 1
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(~equals_previous) - 1
    return ranks


class _Buckets:
    """Suffix array buckets keyed by first symbol, with L-type suffixes before S-type in each."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        bounds = np.append(0, np.cumsum(sizes)[1::2])
        self._text = text
        self._from_left = bounds[:-1]
        self._from_right = len(text) - bounds[1:]
        self._smaller_slots = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # No symbol precedes suffix zero, so zero can mark the slots that the first pass skips.
        suffix_array = np.where(self._smaller_slots, np.int32(0), np.int32(_PENDING))
        _append_to_buckets(
            suffix_array[::-1],
            self._from_right.copy(),
            lms_suffixes[::-1],
            self._text[lms_suffixes[::-1]],
        )
        _induce_sort(suffix_array, self._from_left.copy(), self._larger_before)
        suffix_array[1:][self._smaller_slots[1:]] = _PENDING
        _induce_sort(suffix_array[::-1], self._from_right.copy(), self._smaller_before)
        return suffix_array


def _induce_sort(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """For each suffix ``i`` scanned, append ``i - 1`` to its bucket unless its symbol is zero."""
    cursor, lookahead = 0, _SHORTEST_LOOK
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + lookahead]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        cursor = cursor + len(block)
        lookahead = min(2 * len(block) + _SHORTEST_LOOK, _LONGEST_LOOK)
        symbols = preceding_symbols.take(block)
        (to_induce,) = (symbols != 0).nonzero()
        if len(to_induce):
            _append_to_buckets(
                suffix_array, bucket_heads, block[to_induce] - 1, symbols[to_induce]
            )


def _append_to_buckets(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
):
    """Write the suffixes to the next free slots of their buckets, preserving input order."""
    sort_indices = symbols.argsort(kind="stable")
    symbols = symbols[sort_indices]
    (bounds,) = np.concatenate([[True], symbols[1:] != symbols[:-1], [True]]).nonzero()
    run_starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    buckets = symbols[run_starts].astype(np.intp)
    next_free = bucket_heads[buckets]
    suffix_array[(next_free - run_starts).repeat(counts) + np.arange(len(symbols))] = (
        suffixes[sort_indices]
    )
    bucket_heads[buckets] = next_free + counts
