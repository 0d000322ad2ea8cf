"""Test that wavelet-matrix shards round-trip the tokenizer's token IDs exactly."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from kith.llm.chunk_tokenizer import cached_tokenizer
from kith.llm.queries import END_ID, SHARD_TOKENIZER, token_shard_digests
from kith.llm.token_shards import TokenShards, write_token_shards
from kith.llm.vocabularies import read_vocabulary, vocabulary_path
from kith.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_columns,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.sessions import (
    NO_BROADCAST_SETTINGS,
    configured,
    get_executed_plan,
    sum_scan_metric,
)


def encode_texts(texts, tokenizer_name: str = SHARD_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, END_ID] for encoding in encodings]


@given(
    st.sampled_from([1, 2, 511, 512, 513, 40_000]),
    st.sampled_from([1, 2, 3, 256, 70_000]),
)
@settings(deadline=None)
def test_access_rank_and_select_match_original_sequence(size, alphabet_size):
    ids = np.random.default_rng(size).integers(alphabet_size, size=size)
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_bytes(original.alphabet, original.to_bytes(), size)
    assert (matrix.decode() == ids).all() and (
        matrix.access(np.arange(size)) == ids
    ).all()
    assert len(matrix.planes) == max(len(set(ids)) - 1, 1).bit_length()
    for token in (ids[0], ids[-1]):
        assert (
            matrix.rank(token, np.arange(size) + 1) == np.cumsum(ids == token)
        ).all()
        positions = np.flatnonzero(ids == token)
        assert (matrix.select(token, np.arange(len(positions))) == positions).all()
    assert matrix.rank(alphabet_size, np.array([size])) == 0


@pytest.mark.parametrize("name", [SHARD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(1)
    fragments = [*"".join(EDGE_CASE_TEXTS[1:-1]), "<|endoftext|>", "'s"]
    texts = [
        "".join(rng.choice(np.array(fragments, object), size % 40))
        for size in range(4000)
    ]
    ids, offsets = cached_tokenizer(read_vocabulary(vocabulary_path(name))).encode(
        pa.array(texts)
    )
    assert [
        [*doc_tokens, END_ID] for doc_tokens in np.split(ids, offsets[1:-1])
    ] == encode_texts(texts, name)


@pytest.mark.parametrize("splits_at_capitals", [False, True])
def test_encodes_plain_words_correctly_when_mixed_with_other_chunks(splits_at_capitals):
    tokenizer = Tokenizer.from_file(vocabulary_path(SHARD_TOKENIZER))
    if splits_at_capitals:
        uppercase_splitter = pre_tokenizers.Split(Regex("[A-Z]"), "merged_with_next")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [uppercase_splitter, tokenizer.pre_tokenizer]
        )
        tokenizer.normalizer = None
    texts = [
        f"a {char}\n\nx{char}y {char * 3}, 12 b{char}"
        for char in map(chr, range(33, 0x500))
    ]
    ids, offsets = cached_tokenizer(tokenizer.to_str().encode()).encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_sample_corpus_round_trips_through_shard_files(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_columns(small_dir, "documents", "doc_id", "text"))
    )
    ids = encode_texts(texts)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert rows(token_shard_digests(spark, small_dir)) == list(expected)


def test_reads_counts_and_searches_edge_case_rows_across_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(0, 50_000),
        *(text_of(seed, 30) for seed in range(60)),
    ]
    sorted_rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    docs = add_conflicting_columns(
        documents(spark, sorted_rows[::-1]), "ids", "start", "part"
    ).repartition(3)
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = vocabulary_path(SHARD_TOKENIZER)
    shards = write_token_shards(
        docs, output_dir, tokenizer_path, END_ID, shard_tokens=500
    )
    assert len(list(tmp_path.glob("tokens/shards/*.zstd.parquet"))) > 5

    ids = encode_texts(text for _, text in sorted_rows)
    starts = list(accumulate(map(len, ids), initial=0))
    stream = np.concatenate(ids)
    assert sorted(shards.documents().collect(), key=lambda row: row.start) == [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), start, doc_tokens in zip(sorted_rows, starts, ids)
    ]
    positions = [0, 700, len(stream) - 1]
    token = int(stream[-9])
    assert rows(shards.tokens_at([-1, *positions, len(stream)])) == [
        (p, stream[p]) for p in positions
    ]
    assert rows(shards.counts([END_ID, 60_000])) == [
        (END_ID, len(sorted_rows)),
        (60_000, 0),
    ]
    assert rows(shards.occurrences(token)) == [
        (start + offset, doc_id, offset)
        for (doc_id, _), start, doc_tokens in zip(sorted_rows, starts, ids)
        for offset in np.flatnonzero(np.array(doc_tokens) == token)
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_dir, tokenizer_path, END_ID)


def test_position_lookup_scans_only_matching_shard(spark, tmp_path):
    texts = [text_of(seed, 30) for seed in range(40)]
    write_args = (str(tmp_path / "tokens"), vocabulary_path(SHARD_TOKENIZER), END_ID)
    shards = write_token_shards(
        documents(spark, enumerate(texts)), *write_args, shard_tokens=1
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = shards.tokens_at([1000])
        # The scans return only the matching shard and its manifest row.
        assert sum_scan_metric(result_df, "numOutputRows") == 2
    assert rows(result_df) == [(1000, np.concatenate(encode_texts(texts))[1000])]
    assert shards.tokens_at([]).isEmpty() and shards.occurrences(60_000).isEmpty()


def test_broadcasts_manifest_only_within_size_limit(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "tokens")
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    with configured(spark, NO_BROADCAST_SETTINGS):
        shards = write_token_shards(
            docs, output_dir, vocabulary_path(SHARD_TOKENIZER), END_ID
        )
        monkeypatch.setattr("kith.llm.token_shards.MAX_BROADCAST_MANIFEST_BYTES", 1)
        broadcast_df = shards.documents()
        shuffled_df = TokenShards(spark, output_dir).documents()
        assert "Broadcast" in get_executed_plan(
            broadcast_df
        ) and "Broadcast" not in get_executed_plan(shuffled_df)
        assert rows(broadcast_df) == rows(shuffled_df)


def test_empty_table_has_no_documents(spark, tmp_path):
    write_args = (str(tmp_path / "tokens"), vocabulary_path(SHARD_TOKENIZER), END_ID)
    assert write_token_shards(documents(spark, []), *write_args).documents().isEmpty()
