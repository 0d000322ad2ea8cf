"""Batch encoding of many short chunks with a ``tokenizers`` file.

The library's cost is dominated by per-text overhead rather than text length, so chunks are
concatenated into larger texts and the resulting ids are split back into chunks afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from kith.llm.arrays import to_list_array
from kith.llm.word_cache import WordCache

_CHUNKS_PER_TEXT = 64

# Cannot occur within a chunk, because texts are always split between these two characters.
_SEPARATOR = "~ "

# Whitespace followed by only basic Latin and Cyrillic letters.
_PLAIN_WORD_PATTERN = re.compile(r"[ \n]+[A-Za-zÀ-ÖØ-öø-ÿА-я]+")

# A tokenizer that encodes words independently gives the same ids for this text whole or chunked.
_PROBE_TEXT = "It's a  probe,\n\nof 12 New York wörds, e.g. example.org. \n"


class _ChunkTokenizer:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._mark = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if self._mark:
            self._ends_word[[*vocabulary.values()]] = [
                t.endswith(self._mark) for t in vocabulary
            ]

    def encode(self, chunks: Sequence[str]) -> pa.Array:
        """Return the token ids of each chunk."""
        if not self._mark:
            return self._by_separators(chunks)
        is_plain = np.array(
            [bool(_PLAIN_WORD_PATTERN.fullmatch(chunk)) for chunk in chunks]
        )
        other_ids = self._by_separators([*compress(chunks, ~is_plain)])
        all_ids = pa.concat_arrays(
            [other_ids, self._by_word_ends([*compress(chunks, is_plain)])]
        )
        return all_ids.take(
            np.where(is_plain, len(other_ids) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )

    def _ids(self, chunks: Iterable[str], separator: str) -> np.ndarray:
        texts = [
            separator.join([*batch, ""]) for batch in batched(chunks, _CHUNKS_PER_TEXT)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )

    def _by_separators(self, chunks: Sequence[str]) -> pa.Array:
        ids = self._ids(chunks, _SEPARATOR)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _by_word_ends(self, words: Sequence[str]) -> pa.Array:
        """Encode words and split the ids on end-of-word tokens, if each word has exactly one.

        This avoids separators, which are as expensive to encode as the words themselves.
        """
        ids = self._ids(words, "")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._by_separators(words)
        return to_list_array(ids, np.append(0, ends))


@lru_cache(1)
def cached_tokenizer(tokenizer_file: bytes) -> WordCache:
    """Return a caching tokenizer, built once per Python worker and shared across its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    cache = WordCache(_ChunkTokenizer(tokenizer).encode)
    if cache.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
        raise ValueError("the tokenizer must not merge past the end of a word")
    return cache
