"""Words and word shingles of a batch of texts, as 64-bit hashes of their UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kith.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    offsets_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    from_binary_array,
)

SHINGLE_WORDS = 5

# Lookup tables defining which bytes are part of a word. Both include every non-ASCII byte.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Latin-1 symbols, general and CJK punctuation, and the replacement character.
_NON_ASCII_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FFFD}]"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashSequences(NamedTuple):
    """One sequence of hashes per text."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def distinct(self) -> HashSequences:
        """Return each sequence sorted and deduplicated."""
        values = self.values.copy()
        for sequence in np.split(values, self.bounds[1:-1]):
            sequence.sort()
        unique_indices = np.flatnonzero(run_start_mask(values, self.bounds))
        return HashSequences(
            values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the hashes that already occurred earlier in their sequence."""
        keys = self.values + offsets_to_sequence_ids(self.bounds).view(np.uint64)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order], self.bounds[:1]))
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.minimum.reduceat(order, run_starts)] = False
        return is_duplicate


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation and invalid UTF-8 with spaces."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw])
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_bytes: bytes
) -> tuple[np.ndarray, ...]:
    """Return the start offset and byte length of every word in a buffer of concatenated texts."""
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span, ignoring ASCII case and reading eight bytes at a time."""
    lowered = data.tobytes().lower() + bytes(8)
    windows = np.ndarray(len(data) + 1, "<u8", lowered, strides=(1,))
    hashes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        splitmix64(tail_blocks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
    )
    return splitmix64(hashes)


def words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> HashSequences:
    """Hash each text's words in order. A word is a maximal run of bytes set in ``word_bytes``."""
    data, offsets = from_binary_array(texts)
    starts, lengths = find_word_spans(data, offsets, word_bytes)
    return HashSequences(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def hash_shingles(
    sequences: HashSequences, width: int = SHINGLE_WORDS
) -> HashSequences:
    """Hash each ``width``-word window in order. Shorter texts give one shingle, empty ones none."""
    values, sizes = sequences.values, sequences.sizes
    words_left = np.repeat(sequences.bounds[1:], sizes) - np.arange(len(values))
    combined = values.copy()
    for step in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined[:-step] += values[step:] * (words_left[:-step] > step)
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return HashSequences(
        splitmix64(combined[concat_ranges(sequences.bounds[:-1], counts)]),
        lengths_to_offsets(counts),
    )
