"""Test that each corpus pipeline stage removes only the documents it targets."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

import corpus_pipeline
from kith.llm.tables import SCHEMAS, read_table
from kith.sources.scratch import save
from kith.sources.tables import get_table_path
from tests.llm.corpus import (
    replace_random_words,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
)
from tests.llm.test_byte_bpe import true_ids
from tests.llm.test_classifiers import half_junk, insulting
from tests.support.compare import rows
from tests.support.networks import make_df

BENCHMARK_ITEM = text_of(9000, 25)
CLEAN_DOCS = {
    **{n: text_of(n, 60 + 2 * n) for n in range(120)},
    120: text_of(120, 60_000),
}
REMOVED_DOCS_BY_STAGE = {
    "toxicity": {n: insulting(n) for n in range(200, 240)},
    "quality": {**{n: half_junk(n) for n in range(300, 340)}, 340: None, 341: ""},
    "near_dedup": {
        400: CLEAN_DOCS[1],
        401: replace_random_words(generate_words(100, 260), 2, 1),
    },
    "decontamination": {500: f"{text_of(500, 3000)} {BENCHMARK_ITEM}"},
}


def write_corpus(spark, data_dir) -> str:
    texts = CLEAN_DOCS | {
        n: text
        for removed in REMOVED_DOCS_BY_STAGE.values()
        for n, text in removed.items()
    }
    tables = {
        "documents": [
            (n, text, None, None, None)
            for n, text in [*texts.items(), (2, CLEAN_DOCS[2])]
        ],
        "labels": [
            (
                n,
                int(n not in REMOVED_DOCS_BY_STAGE["quality"]),
                int(n in REMOVED_DOCS_BY_STAGE["toxicity"]),
            )
            for n in texts
            if n % 3
        ],
        "benchmark": [(0, BENCHMARK_ITEM), (1, None)],
    }
    for name, table_rows in tables.items():
        make_df(spark, SCHEMAS[name], table_rows).write.parquet(
            get_table_path(str(data_dir), name)
        )
    return str(data_dir)


def test_each_filter_removes_expected_documents_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    docs = add_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "row", "label"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, save(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert {
            row.doc_id for row in input_df.subtract(docs).collect()
        } == REMOVED_DOCS_BY_STAGE[name].keys()
    assert docs.count() == len(CLEAN_DOCS)


def test_end_to_end_run_encodes_clean_documents(spark, tmp_path):
    actual = rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)))
    assert actual == [
        (n, true_ids(text), len(true_ids(text))) for n, text in CLEAN_DOCS.items()
    ]


def test_toxicity_and_quality_thresholds_are_inclusive(spark, small_dir, monkeypatch):
    # The stub model parses each text as its score.
    stub_model = SimpleNamespace(
        score=lambda texts: texts.cast(pa.float64()).to_numpy()
    )
    for name in ("toxicity_model", "quality_model"):
        monkeypatch.setattr(corpus_pipeline, name, lambda docs, labels: stub_model)
    input_rows = list(enumerate(["0.4999", "0.5", "0.6999", "0.7"]))
    docs = documents(spark, input_rows)
    assert rows(corpus_pipeline.remove_toxic(spark, docs, small_dir)) == input_rows[:1]
    assert rows(corpus_pipeline.remove_poor(spark, docs, small_dir)) == input_rows[3:]


def test_downstream_stages_handle_nulls_threshold_ties_and_conflicting_columns(
    spark, tmp_path
):
    benchmark_words = generate_words(9001, 8)
    doc_words = generate_words(9002, 8)
    benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], [(0, " ".join(benchmark_words))]
    )
    benchmark_df.write.parquet(get_table_path(str(tmp_path), "benchmark"))
    # Seven of eight words cover three of four shingles, exactly the threshold of both filters.
    threshold_rows = [(5, " ".join(doc_words[:7])), (6, " ".join(benchmark_words[:7]))]
    retained_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, ""),
        (4, " ".join(doc_words)),
    ]
    input_df = documents(spark, [*retained_rows, *threshold_rows, retained_rows[-1]])
    docs = add_conflicting_columns(
        input_df, "token_ids", "n_tokens", "row_hash", "_word"
    )
    for (_, stage), remaining_rows in zip(
        corpus_pipeline.STAGES[2:], (threshold_rows[1:], [])
    ):
        docs = save(stage(spark, docs, str(tmp_path)))
        assert rows(docs.select("doc_id", "text")) == [*retained_rows, *remaining_rows]
    expected = [
        (n, ids, len(ids))
        for n, text in retained_rows
        for ids in [true_ids(text or "")]
    ]
    assert rows(corpus_pipeline.encode(spark, docs, str(tmp_path))) == expected


def test_every_stage_handles_empty_table(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), small_dir).isEmpty()
