"""Test that hashed words and shingles give the same results as their unhashed equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kith.llm.arrays import HashIndex
from kith.llm.words import normalize_texts, hash_shingles, words
from tests.llm.corpus import shingle_set

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x00",
    "\xa0",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@given(TEXTS)
@settings(deadline=None)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed_sets = hash_shingles(
        words(pa.array(["skipped", *texts], pa.string())[1:])
    ).distinct()
    expected_sets = [
        shingle_set((text or "").encode().lower().split()) for text in texts
    ]
    for i, left in enumerate(expected_sets):
        for j, right in enumerate(expected_sets):
            assert len(np.intersect1d(hashed_sets.of(i), hashed_sets.of(j))) == len(
                left & right
            )


@given(TEXTS)
@settings(deadline=None)
def test_duplicate_words_are_flagged_per_text(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    expected = [
        word in tokens[:position]
        for tokens in tokenized
        for position, word in enumerate(tokens)
    ]
    assert words(pa.array(texts, pa.string())).repeats().tolist() == expected


@given(
    st.lists(st.integers(0, 9)), st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9))
)
def test_hash_index_returns_all_matching_pairs(keys, probe_keys):
    actual = HashIndex(np.array(keys, np.uint64)).matches(
        np.array(probe_keys, np.uint64)
    )
    expected = [
        (i, j)
        for i, probe in enumerate(probe_keys)
        for j, key in enumerate(keys)
        if probe == key
    ]
    assert list(zip(*actual)) == expected


def test_invalid_utf8_bytes_act_as_word_separators():
    # Synthetic, deliberately corrupted text.
    corrupted = pa.array([b"One\xffTwo", "“É”".encode()]).view(pa.string())
    assert normalize_texts(corrupted).to_pylist() == ["one two", " é "]
