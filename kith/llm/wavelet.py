"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over a sequence of token ids.

Bit plane ``n`` stores bit ``n`` of every token's code, most significant first. After each plane the
sequence is stably sorted by that bit. Tracing a position through the planes answers access, rank
and select queries in a few operations per plane, without decoding the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kith.llm.arrays import lengths_to_offsets

BLOCK_BITS = 512

# Planes are sorted in chunks of this many positions so that each chunk fits in the CPU cache.
_CHUNK_BITS = 64 * BLOCK_BITS

_WORD_OFFSETS = np.arange(0, BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A vector of ``size`` bits in blocks of eight words, with a cumulative popcount per block."""

    blocks: np.ndarray
    size: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls.from_bytes(packed.ljust(cls.byte_count(len(bits)), b"\0"), len(bits))

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> BitPlane:
        return cls(np.frombuffer(data, "<u8").reshape(-1, len(_WORD_OFFSETS)), size)

    @staticmethod
    def byte_count(size: int) -> int:
        return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the stable sort by these bits as (source chunk, positions in it, target slice)."""
        bits = np.unpackbits(self._bytes(), count=self.size, bitorder="little").view(
            bool
        )
        for mask, target in ((~bits, 0), (bits, self.zeros)):
            for start in range(0, self.size, _CHUNK_BITS):
                chunk = slice(start, start + _CHUNK_BITS)
                (positions,) = mask[chunk].nonzero()
                yield chunk, positions, slice(target, target + len(positions))
                target += len(positions)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._bytes()[positions // 8] >> positions % 8) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix = (
            self.blocks[block]
            & _LOW_BIT_MASKS[np.clip(offset[:, None] - _WORD_OFFSETS, 0, 64)]
        )
        ones = self._ones_before[block] + np.bitwise_count(prefix).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        ones = self._ones_before
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(
            self.blocks[unique_blocks].view(np.uint8), bitorder="little"
        )
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )[inverse]
        bit_offsets = (
            np.flatnonzero(bits == bit)[match_offsets + ranks - block_ranks[block]]
            % BLOCK_BITS
        )
        return block * BLOCK_BITS + bit_offsets

    def _bytes(self) -> np.ndarray:
        return self.blocks.ravel().view(np.uint8)


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence encoded as indices into ``alphabet``, sorted by descending frequency.

    This uses only as many planes as the shard's own vocabulary needs, and keeps the high-order
    planes sparse so that they compress well.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        sorted_codes = np.empty_like(codes)
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            planes.append(BitPlane.of((codes & (1 << level)) != 0))
            for chunk, positions, target in planes[-1].moves():
                sorted_codes[target] = codes[chunk].take(positions)
            codes, sorted_codes = sorted_codes, codes
        return cls(alphabet, planes)

    @classmethod
    def from_bytes(cls, alphabet: np.ndarray, data: bytes, size: int) -> WaveletMatrix:
        plane_bytes = BitPlane.byte_count(size)
        parts = (
            data[start : start + plane_bytes]
            for start in range(0, len(data), plane_bytes)
        )
        return cls(alphabet, [BitPlane.from_bytes(part, size) for part in parts])

    def to_bytes(self) -> bytes:
        return b"".join(plane.blocks.tobytes() for plane in self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros_like(positions)
        final_positions = self._follow(token, np.append(0, positions))
        return final_positions[1:] - final_positions[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``token`` with each zero-based rank."""
        positions = self._follow(token, np.zeros(1, np.int64)) + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the whole sequence by inverting the sorts, which is much faster than ``access``."""
        codes = np.zeros(self.planes[0].size, np.min_scalar_type(len(self.alphabet)))
        unsorted_codes = np.empty_like(codes)
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            for chunk, positions, target in plane.moves():
                unsorted_codes[chunk][positions] = codes[target]
            codes, unsorted_codes = unsorted_codes, codes
        return self.alphabet[codes]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.flatnonzero(self.alphabet == token)[0])
        max_level = len(self.planes) - 1
        return [
            (plane, (code >> max_level - level) & 1)
            for level, plane in enumerate(self.planes)
        ]

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.rank(bit, positions) + bit * plane.zeros
        return positions
