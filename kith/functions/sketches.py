"""HyperLogLog sketches stored as rows of registers, with values matching ``hll_sketch_agg``.

Unlike Spark's binary sketches, these allow individual registers to be compared and transferred.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from kith.functions.hashing import murmur3

_BIT_VALUES = np.uint64(1) << np.arange(64, dtype=np.uint64)
_SKETCH_BATCH_SIZE = 128


def _batch_slices(sketches: np.ndarray) -> list[slice]:
    return [
        slice(i, i + _SKETCH_BATCH_SIZE)
        for i in range(0, len(sketches), _SKETCH_BATCH_SIZE)
    ]


def compute_register_updates(ids: np.ndarray, precision: int) -> dict[str, np.ndarray]:
    """Return the ``register`` index that each id hashes to and the ``rank`` it contributes."""
    h1, h2 = murmur3(ids)
    ranks = np.minimum(65 - np.searchsorted(_BIT_VALUES, h2, side="right"), 63)
    return {
        "register": (h1 % 2**precision).astype(np.int32),
        "rank": ranks.astype(np.int8),
    }


def estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the distinct count of each sketch (Ertl, 2017). Sketches must be non-empty."""
    num_sketches, num_registers = sketches.shape
    zero_frac = np.empty(num_sketches)
    mean_prob = np.empty(num_sketches)
    for batch in _batch_slices(sketches):
        zero_frac[batch] = (
            np.bitwise_count(np.packbits(sketches[batch] == 0, axis=1)).mean(axis=1) / 8
        )
        # Build the float32 bit pattern of 2 ** -rank directly.
        powers = (127 - sketches[batch]).astype(np.uint32) << 23
        mean_prob[batch] = powers.view(np.float32).mean(axis=1)
    mean_prob += sum(
        2.0 ** (n - 1) * zero_frac ** (2**n)
        for n in range(1, num_registers.bit_length() + 6)
    )
    return np.rint(num_registers / (2 * np.log(2) * mean_prob)).astype(np.int64)


def encode_register_deltas(
    sketches: np.ndarray, baseline: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``ranks`` that exceed ``baseline`` and a two-level bitmap of their positions."""
    mask = sketches > baseline
    bitmap = np.packbits(mask, axis=1)
    nonzero_bytes = bitmap > 0
    ranks = np.concatenate(
        [np.extract(mask[batch], sketches[batch]) for batch in _batch_slices(mask)]
    )
    return {
        "used": np.packbits(nonzero_bytes, axis=1),
        "bits": bitmap[nonzero_bytes],
        "ranks": ranks,
    }


def decode_register_deltas(
    deltas: Mapping[str, np.ndarray], num_registers: int
) -> np.ndarray:
    """Expand the output of ``encode_register_deltas`` into sketches. Omitted registers are zero."""
    bitmap = np.unpackbits(deltas["used"], axis=1, count=num_registers // 8)
    bitmap[bitmap > 0] = deltas["bits"]
    sketches = np.unpackbits(bitmap, axis=1)
    ranks = deltas["ranks"]
    for batch in _batch_slices(sketches):
        indices = np.flatnonzero(sketches[batch].view(bool))
        sketches[batch].ravel()[indices], ranks = (
            ranks[: len(indices)],
            ranks[len(indices) :],
        )
    return sketches
