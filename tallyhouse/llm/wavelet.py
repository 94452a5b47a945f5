"""A wavelet matrix that stores token ids as bit planes and supports queries without decoding.

The layout follows "The wavelet matrix" (2015). Each plane holds one bit of every token's code,
and the codes are stably partitioned by that bit for the next plane. Tokens are encoded by frequency
rank, which minimizes the number of planes and keeps the first ones sparse, so they compress well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.words import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)
_SELECTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with cumulative popcounts for constant-time rank queries."""

    blocks: np.ndarray
    ones_before: np.ndarray
    size: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array, with padding to allow a rank query at the end position."""
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.view(np.uint8).ravel()[: len(packed)] = packed
        return cls(
            blocks, lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)), len(bits)
        )

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> BitPlane:
        """Deserialize a plane written by :meth:`to_bytes`."""
        words = np.frombuffer(data, "<u8", (size // _BLOCK_BITS + 1) * _BLOCK_WORDS)
        popcounts = np.frombuffer(data, "<u2", offset=words.nbytes)
        return cls(words.reshape(-1, _BLOCK_WORDS), lengths_to_offsets(popcounts), size)

    def to_bytes(self) -> bytes:
        """Serialize the blocks, followed by each block's popcount as a 16-bit integer."""
        return self.blocks.tobytes() + np.diff(self.ones_before).astype("<u2").tobytes()

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.size - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = self.blocks.view(np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.blocks.view(np.uint8).ravel()[positions // 8] >> positions % 8 & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        popcounts = np.bitwise_count(self.blocks[block_ids] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self.ones_before[block_ids] + popcounts
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self.ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, for codes with the given bit."""
        return self.rank(bit, positions) + bit * self.zeros


@dataclass(frozen=True)
class WaveletMatrix:
    """An indexed sequence of token ids. ``alphabet`` maps each code to its token id."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions from the last plane to the first."""
        codes = self.planes[-1].bits().astype(np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes[:-1]), start=1):
            bits = plane.bits()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = parent_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.below(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Count the occurrences of a token id."""
        start, stop = self._bottom_range(self._bits_of(token))
        return int(stop - start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        bits = self._bits_of(token)
        positions = np.arange(*self._bottom_range(bits))
        for start in range(0, len(positions), _SELECTS_PER_BATCH):
            batch = positions[start : start + _SELECTS_PER_BATCH]
            for plane, bit in zip(reversed(self.planes), reversed(bits), strict=True):
                batch[:] = plane.select(bit, batch - bit * plane.zeros)
        return positions

    def _bits_of(self, token: int) -> list[int]:
        """Return the token's code as one bit per plane, or an empty list if the token is absent."""
        codes = np.flatnonzero(self.alphabet == token)
        shifts = range(len(self.planes))
        return [int(code) >> shift & 1 for code in codes for shift in reversed(shifts)]

    def _bottom_range(self, bits: list[int]) -> np.ndarray:
        bounds = np.array([0, self.planes[0].size if bits else 0])
        for plane, bit in zip(self.planes, bits):
            bounds = plane.below(bit, bounds)
        return bounds
