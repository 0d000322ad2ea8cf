"""Queries that run each corpus operator, with production settings, on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm import url_filter
from kith.llm.byte_bpe import round_trip_documents
from kith.llm.conversations import repair_conversations
from kith.llm.decontamination import find_leaks
from kith.llm.html_text import extract_main_text
from kith.llm.language_model import fit_language_model, score_texts
from kith.llm.license_notices import standard_notices
from kith.llm.licenses import identify_licenses
from kith.llm.near_duplicates import near_duplicate_groups
from kith.llm.neighbours import nearest_neighbours
from kith.llm.quality import QualityModel, fit_quality, score_quality
from kith.llm.resampling import HashedNgrams, resample
from kith.llm.tables import create_literal_table, read_optional_table, read_table
from kith.llm.token_shards import write_token_shards
from kith.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kith.llm.training import deduplicate_labels
from kith.llm.vocabularies import vocabulary_path
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import new_scratch_path, save

SHARD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Predicates that select the holdout set used to evaluate each model.
TOXICITY_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 <=> 0"
QUALITY_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 4 <=> 2"
LANGUAGE_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 7 <=> 2"

RESAMPLING_SEED = 2024

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "adult porn xxx casino poker bets betting pills viagra ads spam".split()
)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the training split's toxic labels. Non-toxic labels only contribute to the prior."""
    train_labels = labels.filter(f"NOT ({TOXICITY_HOLDOUT_FILTER})")
    deduplicated = deduplicate_labels(
        train_labels.selectExpr("doc_id", "toxic AS label")
    )
    prior = aggregate_by(deduplicated, [], prior="coalesce(avg(label), 0)").first()[0]
    return fit_toxicity(docs, deduplicated.filter("label = 1"), prior)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the training split's quality labels."""
    train_labels = labels.filter(f"NOT ({QUALITY_HOLDOUT_FILTER})")
    return fit_quality(docs, train_labels.selectExpr("doc_id", "quality AS label"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its containment."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a license notice, with the matching template."""
    templates = read_optional_table(
        spark, data_dir, "license_templates"
    ) or standard_notices(spark)
    return identify_licenses(read_table(spark, data_dir, "documents"), templates)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_shard_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each one's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(SHARD_TOKENIZER, tokenizer_dir)
    shards = write_token_shards(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, END_ID
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, toxicity_model(docs, labels))
    return scored.selectExpr(
        "doc_id", f"{TOXICITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _infer_seeds(rule_results: DataFrame) -> DataFrame:
    """Infer host seeds from URL rules and hostnames, for use when there is no seed table."""
    hostname_seeds = url_filter.seeds_from_names(rule_results, BLOCKED_HOST_WORDS)
    return union_by_name(url_filter.seeds_from_rules(rule_results), hostname_seeds)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page by its URL rule, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_literal_table(spark, URL_RULES, "verdict", "host", "path")
    rule_results = save(url_filter.apply_rules(pages, rules))
    seeds = read_optional_table(spark, data_dir, "host_seeds") or _infer_seeds(
        rule_results
    )
    links = url_filter.build_host_graph(pages)
    return url_filter.classify_urls(
        rule_results, url_filter.compute_host_reputation(links, seeds)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, quality_model(docs, labels))
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    round_trips = round_trip_documents(
        read_table(spark, data_dir, "documents"), ranks_path
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_trips.select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make its roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).report()


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after repair, each with its edit and original turn number."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and rank in a 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(docs, target, HashedNgrams(longest=1), seed=RESAMPLING_SEED)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(
        docs, fit_language_model(docs.filter(f"NOT ({LANGUAGE_HOLDOUT_FILTER})"))
    )
    return scored.selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_FILTER} AS held_out", *scored.columns[1:]
    )
