"""Test that byte-level BPE matches tiktoken, even after appends and edits, and decodes exactly."""

from __future__ import annotations

import base64
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kith.llm import word_cache
from kith.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    apply_text_edit,
    encode_documents,
    round_trip_documents,
)
from kith.llm.queries import BYTE_BPE_RANKS_FILE, bpe_round_trips
from kith.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_columns,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.networks import make_df

TEXT_FRAGMENTS = [
    *"".join(EDGE_CASE_TEXTS[1:-1]),
    "'s",
    "the",
    "ing",
    "aaaa",
    "----",
    "    ",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@cache
def codec() -> ByteBpe:
    return ByteBpe(read_vocabulary(vocabulary_path(BYTE_BPE_RANKS_FILE)))


@cache
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, read_vocabulary(vocabulary_path(BYTE_BPE_RANKS_FILE)).splitlines()
    )
    ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def true_ids(text: str | None) -> list[int]:
    return library().encode_ordinary(text or "")


@given(st.lists(TEXT, min_size=1))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tiktoken(texts):
    ids, offsets = codec().cache.encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == list(
        map(true_ids, texts)
    )


def test_unicode_pretokenization_matches_tiktoken():
    # An apostrophe is grouped with a preceding symbol, but starts a contraction suffix after a
    # letter or digit.
    code_points = (code for code in range(0, 0x40000, 7) if not 0xD800 <= code < 0xE000)
    text = " ".join(f"{chr(code)}'s" for code in code_points)
    assert codec().cache.encode(pa.array([text]))[0].tolist() == true_ids(text)


@given(st.text("aabehnrst", min_size=1, max_size=60))
@settings(deadline=None)
def test_prefix_table_encodes_every_prefix_and_extends_incrementally(word):
    prefix_table = codec().last_tokens(word.encode())
    for length in range(len(word) + 1):
        assert codec().read_back(prefix_table[:length]) == true_ids(word[:length])
        assert codec().last_tokens(word.encode(), prefix_table[:length]) == prefix_table


@given(TEXT, TEXT, TEXT, TEXT)
@settings(deadline=None, max_examples=500)
def test_edit_matches_full_reencode(prefix, old, suffix, new):
    ids = codec().edit(
        true_ids(prefix + old + suffix), len(prefix), len(prefix + old), new
    )
    assert ids == true_ids(prefix + new + suffix)


def test_edit_reencodes_only_nearby_text(monkeypatch):
    calls = []
    monkeypatch.setattr(
        codec(), "encode", lambda text: calls.append(text) or true_ids(text)
    )
    codec().edit(true_ids(text_of(1, 5000)), 9000, 9003, "new")
    assert len("".join(calls)) < 30


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 5000)
    for seed in (1, 2, 3, 1):
        text = text_of(seed, 100)
        assert codec().cache.encode(pa.array([text]))[0].tolist() == true_ids(text)


def test_rejects_token_unreachable_by_merges():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = [
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    ]
    with pytest.raises(ValueError, match="abc"):
        ByteBpe(b"\n".join(lines))


def test_sample_corpus_round_trips(spark, small_dir):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    assert rows(bpe_round_trips(spark, small_dir)) == [
        (
            doc_id,
            len(true_ids(text)),
            digest(",".join(map(str, true_ids(text)))),
            digest(text),
        )
        for doc_id, text in sorted(
            read_columns(small_dir, "documents", "doc_id", "text")
        )
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    ranks_path = vocabulary_path(BYTE_BPE_RANKS_FILE)
    texts = [*EDGE_CASE_TEXTS, text_of(1, 200_000), "ab" * 20_000]
    input_rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    encoded_df = encode_documents(
        add_conflicting_columns(documents(spark, input_rows), "token_ids"), ranks_path
    )
    assert rows(
        encoded_df.withColumn("bytes", decode_tokens("token_ids", ranks_path))
    ) == [
        (doc_id, true_ids(text), len(true_ids(text)), (text or "").encode())
        for doc_id, text in input_rows
    ]
    assert encode_documents(documents(spark, []), ranks_path).isEmpty()
    round_trip_df = round_trip_documents(
        documents(spark, input_rows), ranks_path
    ).select(*encoded_df.columns, "decoded")
    assert rows(round_trip_df) == rows(
        encoded_df.withColumn("bytes", decode_tokens("token_ids", ranks_path))
    )


def test_unknown_ids_decode_to_null(spark):
    input_ids = [None, [None], [-1], [0, 10**6], [], [0]]
    df = make_df(spark, "n int, ids array<int>", list(enumerate(input_ids)))
    actual = rows(
        df.select("n", decode_tokens("ids", vocabulary_path(BYTE_BPE_RANKS_FILE)))
    )
    assert [decoded for _, decoded in actual] == [None, None, None, None, b"", b"!"]


def test_apply_text_edit_handles_edits_appends_and_invalid_ids(spark):
    old_ids = true_ids("un café noir")
    edits = [
        (0, old_ids, 3, 7, "thé"),
        (1, old_ids, None, None, "e"),
        (2, old_ids, -4, 3, None),
    ]
    schema = "n int, ids array<int>, start int, stop int, new string"
    edits_df = make_df(spark, schema, [*edits, (3, None, 5, 2, "new")])
    result_df = edits_df.select(
        "n",
        apply_text_edit(
            "ids", "start", "stop", "new", vocabulary_path(BYTE_BPE_RANKS_FILE)
        ),
    )
    expected = ["un thé noir", "un café noire", "café noir", "new"]
    assert [ids for _, ids in rows(result_df)] == list(map(true_ids, expected))
    invalid_df = make_df(
        spark, schema, [(0, ids, 0, 0, "") for ids in ([None], [-1], [10**6])]
    )
    result_df = invalid_df.select(
        apply_text_edit(
            "ids", "start", "stop", "new", vocabulary_path(BYTE_BPE_RANKS_FILE)
        )
    )
    assert rows(result_df) == [(None,)] * 3
