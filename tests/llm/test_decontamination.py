"""Test that the containment search matches a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import duckdb
import pytest

from kith.llm import sql
from kith.llm.__main__ import main
from kith.llm.decontamination import bin_bits, drop_contaminated, find_leaks
from tests.llm.corpus import (
    replace_random_words,
    fetch_sorted_sql_rows,
    documents,
    reference_tokenize,
    generate_words,
    shingle_set,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.networks import make_df

ITEM_LENGTHS = (5, 6, 8, 14, 30, 60, 400)
BENCHMARK_ITEMS = [
    *(text_of(size, size) for size in ITEM_LENGTHS),
    "just three words",
    "",
    None,
]
TEXTS = [
    *(
        f"{text_of(-length, length)} {replace_random_words(generate_words(size, size), edits, length)}\n{text_of(1, 9)}"
        for size in ITEM_LENGTHS
        for edits in (0, 1, 2)
        for length in (0, 700, 40_000)
    ),
    " ".join(generate_words(8, 8)[:7]),
    f"“{BENCHMARK_ITEMS[3].upper().replace(' ', ', ')}!”",
    *("Just three words.", "there are just three words here", "", " ", None),
]


def make_items_df(spark, records):
    return documents(spark, records).toDF("item_id", "text")


def brute_force_overlaps() -> list[tuple]:
    widths = [min(len(reference_tokenize(text)), 5) for text in BENCHMARK_ITEMS]
    docs_by_width = {
        n: [shingle_set(reference_tokenize(text), n) for text in TEXTS]
        for n in set(widths) - {0}
    }
    return sorted(
        (doc_id, item_id, len(doc & item), len(item), len(doc & item) / len(item))
        for item_id, width in enumerate(widths)
        if (item := shingle_set(reference_tokenize(BENCHMARK_ITEMS[item_id])))
        for doc_id, doc in enumerate(docs_by_width[width])
        if len(doc & item) >= 0.75 * len(item)
    )


def test_cli_output_matches_reference_sql(spark, medium_dir, tmp_path):
    main(["benchmark_leaks", medium_dir, output := str(tmp_path / "leaks")])
    assert rows(spark.read.parquet(output)) == fetch_sorted_sql_rows(
        sql.BENCHMARK_LEAKS, medium_dir
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_matches_brute_force_across_item_and_document_sizes(spark, block_bytes):
    docs = add_conflicting_columns(
        documents(spark, enumerate(TEXTS)), "item_id", "containment"
    )
    items = add_conflicting_columns(
        make_items_df(spark, enumerate(BENCHMARK_ITEMS)), "doc_id", "block", "size"
    )
    expected = brute_force_overlaps()
    assert 0.75 in {row[4] for row in expected}
    assert rows(find_leaks(docs, items, block_bytes=block_bytes)) == expected
    clean_df = drop_contaminated(docs, items, block_bytes=block_bytes)
    assert clean_df.columns == docs.columns
    clean_ids = set(range(len(TEXTS))) - {row[0] for row in expected}
    assert [doc_id for (doc_id,) in rows(clean_df.select("doc_id"))] == sorted(
        clean_ids
    )


@pytest.mark.parametrize("search", [find_leaks, drop_contaminated])
def test_broadcasts_one_item_block_at_a_time(spark, monkeypatch, search):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    live_counts = []

    def spy_broadcast(index):
        broadcasts.append(original_broadcast(index))
        live_counts.append(sum(block._jbroadcast.isValid() for block in broadcasts))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    texts = list(enumerate(text_of(n, 30) for n in range(6)))
    result_df = search(
        documents(spark, texts), make_items_df(spark, texts[:3]), block_bytes=250
    )
    assert len(rows(result_df)) == 3 and len(broadcasts) > 1 and max(live_counts) == 1


def test_finds_short_items_in_long_documents(spark):
    short_items = ["Alpha", "beta gamma", "one, two, three", "north east south west"]
    texts = [
        f"{text_of(1, 3000)} {quote} {text_of(2, 9)}"
        for quote in [*short_items, "gamma beta"]
    ]
    docs = documents(spark, enumerate(texts))
    items = make_items_df(spark, enumerate(short_items))
    expected = [(n, n, 1, 1, 1.0) for n in range(4)]
    assert rows(find_leaks(docs, items)) == expected
    assert rows(drop_contaminated(docs, items).select("doc_id")) == [(4,)]
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    connection.register("benchmark", items.toArrow())
    assert sorted(connection.sql(sql.BENCHMARK_LEAKS).fetchall()) == expected


def test_signature_size_grows_with_document_size_and_shrinks_with_item_size():
    assert bin_bits(2**16, 64, 30) >= bin_bits(2**10, 64, 30) + 5
    assert 2 ** bin_bits(2**16, 512, 200) <= 2**16 / 8


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [(1, BENCHMARK_ITEMS[3]), (1, BENCHMARK_ITEMS[3]), (None, BENCHMARK_ITEMS[4])],
    )
    items = make_items_df(
        spark,
        [(5, BENCHMARK_ITEMS[3]), (5, BENCHMARK_ITEMS[3]), (None, BENCHMARK_ITEMS[4])],
    )
    assert [row[:2] for row in rows(find_leaks(docs, items))] == [
        (None, None),
        (1, 5),
        (1, 5),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEMS[3])])
    items = make_items_df(spark, [(1, BENCHMARK_ITEMS[3])])
    assert find_leaks(documents(spark, []), items).isEmpty()
    assert find_leaks(docs, make_items_df(spark, [])).isEmpty()
    assert drop_contaminated(docs, make_items_df(spark, [])).count() == 1


def test_ignores_items_shorter_than_min_words(spark):
    docs = documents(spark, [(1, "the cat"), (2, "on the mat")])
    items = make_df(spark, "item_id bigint, text string", [(0, "The"), (1, "the mat")])
    assert drop_contaminated(docs, items).isEmpty()
    assert rows(drop_contaminated(docs, items, min_words=2)) == [(1, "the cat")]
