"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

``offsets`` always has one more entry than there are sequences: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a sequence or differ from the previous value."""
    mask = np.ones(len(values) + 1, bool)
    mask[1:-1] = values[1:] != values[:-1]
    mask[offsets] = True
    return mask[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def from_binary_array(
    array: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to ``values, offsets``. Nulls become empty sequences."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the bytes of one sequence per element."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one sequence per element."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class HashIndex:
    """Static index of 64-bit hash keys. A bitmap prefilter skips the search for most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._sorted = keys[self._order]
        self._present = np.zeros(16 << len(keys).bit_length(), bool)
        self._present[self._slots(keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``hashes`` and into the keys of every matching pair."""
        candidates = np.flatnonzero(self._present[self._slots(hashes)])
        starts = np.searchsorted(self._sorted, hashes[candidates], "left")
        counts = np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
