"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
that is, encodes to itself. So among the tokens that are suffixes of a given prefix, exactly one is
compatible with the last token of the preceding bytes. The table of these last tokens determines the
encoding of every prefix. No entry depends on later bytes, so entries remain valid when subsequent
text is appended or edited.
"""

from __future__ import annotations

import base64
import math
from bisect import bisect_right
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from kith.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    from_binary_array,
)
from kith.llm.tasks import map_slices, sliced_udf
from kith.llm.vocabularies import read_vocabulary
from kith.llm.word_cache import TOKENISING_SLICE_BYTES, WordCache

# Pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This regex engine has the same Unicode letter and digit classes as tiktoken. The ``regex`` package
# also includes newer characters and would split around them differently.
_PRE_TOKENIZER = Split(Regex(SPLIT_PATTERN), "isolated")

# A piece never spans the end of a word, regardless of the surrounding context.
_WORD_END_PATTERN = rb"(?<=[!-~])(?=[ \n])"
_NEXT_WORD_END = regex.compile(_WORD_END_PATTERN)
_LAST_WORD_END = regex.compile(_WORD_END_PATTERN, regex.REVERSE)


class ByteBpe:
    """BPE encoder and decoder built from a rank file with one base64 token and rank per line."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._spellings = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._endings = ahocorasick.Automaton()
        for token, token_bytes in sorted(self._spellings.items()):
            self._endings.add_word(
                token_bytes.decode("latin-1"), (token, len(token_bytes))
            )
            if len(token_bytes) > 1:
                self._halves[token] = self._last_merge(token_bytes, ranks)
                self._merged[self._halves[token]] = token
        self._endings.make_automaton()
        self._fit = lru_cache(1 << 18)(self.compatible)
        self._by_id = pa.array(
            map(self._spellings.get, range(max(self._spellings) + 1))
        )
        self.cache = WordCache(lambda chunks: [self.encode(chunk) for chunk in chunks])

    def _last_merge(
        self, token_bytes: bytes, ranks: dict[bytes, int]
    ) -> tuple[int, int]:
        for split_pos in range(1, len(token_bytes)):
            parts = token_bytes[:split_pos], token_bytes[split_pos:]
            if all(len(part) == 1 or ranks.get(part) in self._halves for part in parts):
                left, right = ranks[parts[0]], ranks[parts[1]]
                if self.compatible(left, right):
                    return left, right
        raise ValueError(f"no merge of earlier tokens gives {token_bytes!r}")

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as those same tokens.

        Their merges are undone in reverse order. At each step, the two subtokens at the boundary
        must not merge with each other before either is consumed by its own merge. Ties go to the
        leftmost merge.
        """
        merges = self._merged
        merge_pairs = self._halves
        rank_limit = math.inf
        while merges.get((left, right), math.inf) >= rank_limit:
            if right in merge_pairs and (right >= left or left not in merge_pairs):
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of ``piece``, resuming from ``prefix_table``."""
        table = list(prefix_table)
        is_compatible = self._fit
        next_pos = len(prefix_table)
        for end, (token, length) in self._endings.iter(piece.decode("latin-1")):
            if end == next_pos and (
                length > end or is_compatible(table[end - length], token)
            ):
                table.append(token)
                next_pos += 1
        return table

    def read_back(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table, or any prefix of one, to recover the token ids."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._spellings[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        ids = []
        for piece, _ in _PRE_TOKENIZER.pre_tokenize_str(text):
            ids += self.read_back(self.last_tokens(piece.encode()))
        return ids

    def edit(
        self, ids: Sequence[int], start: int, stop: int, replacement: str
    ) -> list[int] | None:
        """Return the ids after replacing ``text[start:stop]``, or ``None`` if they fail to decode.

        Only the affected words are re-encoded.
        """
        try:
            token_bytes = [self._spellings[token] for token in ids]
            ends = list(accumulate(map(len, token_bytes)))
            data = b"".join(token_bytes)
            text = data.decode()
        except (KeyError, UnicodeDecodeError):
            return None
        start_byte = len(text[:start].encode())
        stop_byte = len(text[: max(start, stop)].encode())
        prev_end = _LAST_WORD_END.search(data, 0, start_byte)
        next_end = _NEXT_WORD_END.search(data, stop_byte + 1)
        low = prev_end.start() if prev_end else 0
        high = next_end.start() if next_end else len(data)
        new_ids = self.encode(
            data[low:start_byte].decode() + replacement + data[stop_byte:high].decode()
        )
        return [
            *ids[: bisect_right(ends, low)],
            *new_ids,
            *ids[bisect_right(ends, high) :],
        ]

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each row of ids to bytes; null if the row is null or has a null or unknown id."""
        row_offsets = lengths_to_offsets(
            pc.list_value_length(rows).fill_null(0).to_numpy()
        )
        ids = rows.flatten().fill_null(-1).to_numpy()
        token_bytes = self._by_id.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._by_id)))
        )
        data, byte_offsets = from_binary_array(token_bytes)
        unknown = np.flatnonzero(token_bytes.is_null().to_numpy(zero_copy_only=False))
        is_valid = pc.and_(
            rows.is_valid(), np.diff(np.searchsorted(unknown, row_offsets)) == 0
        )
        return pc.if_else(
            is_valid, to_binary_array(data, byte_offsets[row_offsets]), None
        )


# Built once per Python worker, so the word cache is shared across that worker's tasks.
_get_codec = lru_cache(1)(ByteBpe)


def _encode(rank_file: bytes, texts: pa.Array) -> pa.Array:
    return to_list_array(*_get_codec(rank_file).cache.encode(texts))


def _decode_batch(rank_file: bytes, ids: pa.Array) -> pa.Array:
    return _get_codec(rank_file).decode(ids)


def _round_trip_batch(rank_file: bytes, batch: pa.RecordBatch) -> dict[str, object]:
    ids = _encode(rank_file, batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "token_ids": ids,
        "decoded": _decode_batch(rank_file, ids),
    }


def _edit_batch(rank_file: bytes, *columns: pa.Array) -> pa.Array:
    edits = zip(*(column.to_pylist() for column in columns))
    return pa.array(
        [_get_codec(rank_file).edit(*edit) for edit in edits], pa.list_(pa.int32())
    )


def encoded(text: Column | str, ranks_path: str) -> Column:
    """Encode the full text as token ids, using the rank file at ``ranks_path``.

    There are no special tokens. A null or empty text yields an empty array. Rows are encoded
    independently, so duplicate rows get the same ids and no shuffle is needed.
    """
    encode_fn = partial(_encode, read_vocabulary(ranks_path))
    return sliced_udf(encode_fn, "array<int>", TOKENISING_SLICE_BYTES)(text)


def decode_tokens(ids: Column | str, ranks_path: str) -> Column:
    """Decode an array of token ids to bytes; null for a null array or a null or unknown id."""
    return sliced_udf(partial(_decode_batch, read_vocabulary(ranks_path)), "binary")(
        ids
    )


def apply_text_edit(
    ids: Column | str,
    start: Column | str,
    stop: Column | str,
    replacement: Column | str,
    ranks_path: str,
) -> Column:
    """Replace the characters in ``[start, stop)`` of an encoded text and return the updated ids.

    The result matches a full re-encoding, but only the words around the edit are re-encoded.
    Positions are zero-based and clamped to the text. A null position means the end of the text, so
    two nulls append. A null ``ids`` array or ``replacement`` is treated as empty. The result is
    null if any id is null or unknown, or if the ids end partway through a character.
    """
    max_position = F.lit(np.iinfo(np.int32).max)
    return sliced_udf(partial(_edit_batch, read_vocabulary(ranks_path)), "array<int>")(
        F.coalesce(ids, F.array()),
        *(
            F.greatest(F.coalesce(position, max_position), F.lit(0))
            for position in (start, stop)
        ),
        F.coalesce(replacement, F.lit("")),
    )


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` for every row of ``docs`` (``doc_id, text``).

    Null and duplicate document ids are passed through, other columns are not read, and empty input
    produces empty output. See ``encoded`` for how texts are handled.
    """
    encoded_df = docs.select("doc_id", encoded("text", ranks_path).alias("token_ids"))
    return encoded_df.selectExpr("*", "bigint(size(token_ids)) AS n_tokens")


def round_trip_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return the output of ``encode_documents`` plus a ``decoded`` column of the decoded bytes.

    Runs in a single pass. Applying ``decode_tokens`` to an ``encoded`` column would make Spark
    encode each text twice.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    round_trip_fn = partial(_round_trip_batch, read_vocabulary(ranks_path))
    schema = "doc_id bigint, token_ids array<int>, decoded binary"
    result_df = map_slices(
        texts_df, "text", round_trip_fn, schema, TOKENISING_SLICE_BYTES
    )
    return result_df.selectExpr("*", "bigint(size(token_ids)) AS n_tokens")
