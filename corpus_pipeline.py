"""Corpus pipeline: filter out toxic, low-quality, duplicate and contaminated texts, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. A stage processes the full output of the previous stage, and its result is
checkpointed as Parquet in ``spark.checkpoint.dir`` before the next one starts.

The filters preserve all input columns, regardless of their names, and allow nulls in any of them.
Long texts are never truncated, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kith.llm.byte_bpe import encode_documents
from kith.llm.decontamination import drop_contaminated
from kith.llm.near_duplicates import drop_near_duplicates
from kith.llm.quality import filter_by_quality
from kith.llm.queries import BYTE_BPE_RANKS_FILE, quality_model, toxicity_model
from kith.llm.tables import read_table
from kith.llm.toxicity import drop_toxic
from kith.llm.vocabularies import vocabulary_path
from kith.session import build_session
from kith.sources.files import require_absent
from kith.sources.scratch import save_and_clean_up, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5. Null and empty texts are kept.

    Duplicate rows are kept or dropped together. If no text is confirmed toxic, all rows are kept.
    """
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7. Null and blank texts are dropped.

    Duplicate rows are kept or dropped together. If no text is labelled, every document with at
    least one word is kept.
    """
    return filter_by_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least three quarters of a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` for every row. Null and empty texts have no tokens."""
    return encode_documents(docs, vocabulary_path(BYTE_BPE_RANKS_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the token ids of the documents that pass every filter."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), replacing=docs
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("kith corpus pipeline")
    require_absent(spark, args.output)
    with scratch_space(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
