"""Word-level tokenisation cache, so that encoding cost scales with the number of distinct words.

If a tokenizer never merges across word boundaries, a text's encoding is the concatenation of its
chunks' encodings, where a chunk is a word with its leading whitespace. Only uncached chunks then
need encoding. Arrow finds them and assembles each text's token ids, so no Python code runs per
word occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kith.llm.arrays import to_binary_array, from_binary_array

# Larger slices have a lower proportion of distinct chunks.
TOKENISING_SLICE_BYTES = 4 << 20
CACHE_BYTES = 48 << 20
_CHUNKS_AT_ONCE = 8192

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_MARKS = (0x80, 0x81, 0x9A, 0xC2)
_IDS = pa.list_(pa.int32())


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with per-text offsets. Null texts have no chunks.

    Splits occur before a space or newline that follows a character known not to be whitespace, and
    before a comma or full stop that follows a letter in a-z.
    """
    data, offsets = from_binary_array(texts)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, second_prev_byte = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2)
    )
    follows_non_space = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, _WIDE_SPACE_MARKS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary[1:-1] = is_punctuation[1:] & (data[:-1] - ord("a") < 26)
    is_boundary[spaces[follows_non_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Cache of the token ids of recent chunks, limited to roughly ``CACHE_BYTES``."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[Sequence[int]] | pa.Array]
    ):
        self._encode = encode
        self._known = pa.schema({"chunk": pa.binary(), "ids": _IDS}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        chunks, offsets = split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        entries = self._entries(dict_array.dictionary)
        entry_indices = pc.index_in(dict_array.dictionary, entries["chunk"]).take(
            dict_array.indices
        )
        ids = entries["ids"].combine_chunks().take(entry_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _entries(self, distinct_chunks: pa.Array) -> pa.Table:
        hits = self._known.filter(pc.is_in(self._known["chunk"], distinct_chunks))
        misses = distinct_chunks.filter(
            pc.invert(pc.is_in(distinct_chunks, hits["chunk"]))
        )
        ids = [pa.array([], _IDS)]
        for start in range(0, len(misses), _CHUNKS_AT_ONCE):
            chunk_batch = misses[start : start + _CHUNKS_AT_ONCE].to_numpy(
                zero_copy_only=False
            )
            ids.append(
                pa.array(
                    self._encode([raw.decode(errors="replace") for raw in chunk_batch]),
                    _IDS,
                )
            )
        new_entries = pa.table({"chunk": misses, "ids": pa.concat_arrays(ids)})
        batches = [
            *self._known.to_batches(),
            *(new_entries.to_batches() if len(new_entries) else []),
        ]
        while (
            sum(batch.nbytes for batch in batches) > CACHE_BYTES or len(batches) > 256
        ):
            del batches[0]
        self._known = pa.Table.from_batches(batches, new_entries.schema)
        return pa.concat_tables([hits, new_entries])
