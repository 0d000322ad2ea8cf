"""SQL expressions that spread or sample rows by a hash of their values, and the same in NumPy."""

from __future__ import annotations

import numpy as np

# The constants of xxHash64, and the seed of the SQL function.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42

# The seed with which the SQL sketch functions hash.
_SKETCH_SEED = 9001


def hash_bucket(buckets: str | int, *values: str) -> str:
    """A number below ``buckets`` that is fixed by ``values``."""
    return f"pmod(xxhash64({', '.join(values)}), {buckets})"


def hash_fraction(*values: str | int) -> str:
    """A number strictly between 0 and 1 that looks random but is fixed by ``values``.

    Unlike ``rand`` it is the same when a lost task is run again, however the rows are partitioned.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, values))}), 12) + 0.5D) / {2**52})"


def systematic_sample_exprs(
    count: str, rate: float, *values: str | int
) -> tuple[str, str]:
    """A generator of rows, and for each one a distinct number below ``count``.

    Every number has the chance ``rate``. They are evenly spaced from a start that ``values`` fix,
    so those that are not drawn cost nothing.
    """
    start = hash_fraction(*values) if rate < 1 else "0D"
    last = f"ceil({rate}D * ({count}) - {start}) - 1"
    number = f"least(floor((_draw + {start}) / {rate}D), ({count}) - 1)"
    return f"explode(if({last} < 0, NULL, sequence(0L, {last}))) AS _draw", number


def _rotate_left(bits: np.ndarray, places: int) -> np.ndarray:
    return bits << places | bits >> 64 - places


def _xxhash64(*values: np.ndarray | int) -> np.ndarray:
    first, second, third, fourth, fifth = _PRIMES
    hashed = np.full(1, _SEED, np.uint64)
    for value in values:
        if isinstance(value, int):
            value = np.array(
                [value], np.int32 if -(2**31) <= value < 2**31 else np.int64
            )
        hashed = hashed + fifth + value.itemsize
        if value.itemsize == 4:
            hashed = (
                _rotate_left(hashed ^ value.view(np.uint32) * first, 23) * second
                + third
            )
        else:
            lane = _rotate_left(value.view(np.uint64) * second, 31) * first
            hashed = _rotate_left(hashed ^ lane, 27) * first + fourth
        hashed = (hashed ^ hashed >> 33) * second
        hashed = (hashed ^ hashed >> 29) * third
        hashed ^= hashed >> 32
    return hashed


def hash_bucket_numpy(buckets: int, *values: np.ndarray | int) -> np.ndarray:
    """What ``hash_bucket`` gives for arrays of 32-bit or 64-bit integers."""
    return _xxhash64(*values).view(np.int64) % buckets


def hash_fraction_numpy(*values: np.ndarray | int) -> np.ndarray:
    """What ``hash_fraction`` gives for arrays of 32-bit or 64-bit integers."""
    return ((_xxhash64(*values) >> 12) + 0.5) / 2**52


def _fmix64(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 33) * 0xFF51AFD7ED558CCD
    bits = (bits ^ bits >> 33) * 0xC4CEB9FE1A85EC53
    return bits ^ bits >> 33


def murmur3(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the 128-bit MurmurHash3 that ``hll_sketch_agg`` takes of 64-bit integers."""
    start = _SKETCH_SEED ^ ids.itemsize
    lane = (
        _rotate_left(ids.view(np.uint64) * 0x87C37B91114253D5, 31) * 0x4CF5AD432745937F
    )
    mixed = (lane ^ start) + start
    first = _fmix64(mixed)
    second = _fmix64(mixed + start)
    return first + second, first + 2 * second
