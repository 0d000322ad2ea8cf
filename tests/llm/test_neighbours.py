"""Test that LSH forest nearest-neighbour search has high recall and exact similarity scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kith.llm import neighbours
from kith.llm.neighbours import (
    RECALL,
    TREES,
    measure_recall,
    nearest_neighbours,
    route_to_shards,
)
from kith.llm.prefix_forest import (
    STRING_BITS,
    ShardDirectory,
    hash_keys,
    prefix_key_range,
)
from kith.llm.queries import embedding_neighbours
from kith.sources.scratch import save
from tests.llm.corpus import read_columns, add_conflicting_columns
from tests.support.compare import rows
from tests.support.networks import make_df


def make_embeddings_df(spark, input_rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", list(input_rows))


def validate_and_compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Return recall@5, asserting five rows per query, nearest first, with exact cosines."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids, hits = range(0, len(vectors), 50), 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for query_id, query_rows in zip(query_ids, np.array(results).reshape(-1, 5, 4)):
        cosines = unit_vectors @ unit_vectors[query_id]
        ids = query_rows[:, 2].astype(int)
        assert query_rows[:, 3] == pytest.approx(cosines[ids], abs=1e-12)
        assert (np.diff(query_rows[:, 3]) <= 0).all()
        hits += len(set(ids) & set(np.argsort(-cosines)[1:6]))
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, medium_dir):
    input_rows = sorted(read_columns(medium_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in input_rows])
    assert (
        validate_and_compute_recall(
            rows(embedding_neighbours(spark, medium_dir)), vectors
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", [(17_000, 32), (4000, 256)])
def test_recall_on_random_vectors(spark, tmp_path, shape):
    vectors = np.random.default_rng(1).normal(size=shape)
    columns = {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    pq.write_table(pa.table(columns), tmp_path / "vectors")
    embeddings_df = spark.read.parquet(str(tmp_path / "vectors"))
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    result_df = save(nearest_neighbours(embeddings_df, queries_df))
    assert measure_recall(result_df, embeddings_df, queries_df) == pytest.approx(
        validate_and_compute_recall(rows(result_df), vectors)
    )
    assert validate_and_compute_recall(rows(result_df), vectors) >= 0.9


def test_synchronous_ascent_stops_at_longest_prefix_with_enough_candidates():
    vectors = np.random.default_rng(2).normal(size=(3003, 16))
    index_keys = hash_keys(vectors[3:], 8)
    query_keys = hash_keys(vectors[:3], 8)
    directory = ShardDirectory(index_keys, 1, 100)
    for query_idx, bounds in enumerate(
        np.transpose(prefix_key_range(query_keys, directory.ascend(query_keys, 60)))
    ):
        prefix_lengths = (
            STRING_BITS - np.frexp(index_keys ^ query_keys[:, [query_idx]])[1]
        )
        assert (
            directory.descend(query_keys)[:, query_idx].tolist()
            == prefix_lengths.max(axis=1).tolist()
        )
        is_candidate = (
            (index_keys >= bounds[:, :1]) & (index_keys <= bounds[:, 1:])
        ).any(axis=0)
        depth = np.sort(prefix_lengths, axis=None)[-60]
        assert is_candidate.tolist() == (prefix_lengths.max(axis=0) >= depth).tolist()
        assert is_candidate.sum() < 200


def generate_clustered_vectors(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(num_vectors // 20, 64)).repeat(
        20, axis=0
    ) + 0.4 * rng.normal(size=(num_vectors, 64))


def test_clustered_vectors_have_few_candidates_and_linear_shuffle_size(spark):
    shuffle_sizes = []
    for num_vectors in (4000, 8000):
        embeddings_df = make_embeddings_df(
            spark, enumerate(generate_clustered_vectors(num_vectors))
        )
        routed = route_to_shards(
            embeddings_df, embeddings_df.filter("vec_id % 5 = 0"), 6, RECALL, TREES, 256
        ).toArrow()
        shuffle_sizes.append(len(routed))
    is_query = routed["asks"].to_numpy() == 1
    index_keys = np.sort(routed["lowest"].filter(~is_query))
    key_ranges = (
        routed.filter(is_query).group_by(["vec_id", "lowest", "highest"]).aggregate([])
    )
    candidate_counts = np.searchsorted(index_keys, key_ranges["highest"], "right")
    candidate_counts -= np.searchsorted(index_keys, key_ranges["lowest"])
    assert (
        np.bincount(
            np.unique(key_ranges["vec_id"], return_inverse=True)[1], candidate_counts
        ).max()
        < 800
    )
    assert (
        len(index_keys) == 8000 * TREES and shuffle_sizes[1] <= 2.5 * shuffle_sizes[0]
    )


def test_sampled_directory_preserves_recall_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "DIRECTORY_ROWS", 500)
    vectors = generate_clustered_vectors(6000)
    vectors[:2000] = vectors[0] + 1e-3 * vectors[:2000]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert (
        validate_and_compute_recall(
            rows(nearest_neighbours(embeddings_df, queries_df, shard_rows=256)), vectors
        )
        >= 0.9
    )
    shards = (
        route_to_shards(embeddings_df, queries_df, 6, RECALL, TREES, 256)
        .filter("asks = 0")
        .groupBy("shard")
    )
    assert shards.count().filter("count > 3 * 256").isEmpty()


def test_handles_ties_invalid_vectors_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    input_rows = [
        *[(0, [1.0, 0.0])] * 2,
        *((n, [2.0, 0.0]) for n in range(40, 10, -1)),
        *((n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        *((None, [1.0, 0.0]), (9, [1e300, 0.0]), (9, [0.0, 1.0])),
        *(
            (50, [1.0, 0.0, 0.0]),
            (51, [-1.0, 0.0, 0.0]),
            (100, [0.0, 0.0]),
            (150, [1.0]),
        ),
    ]
    embeddings_df = add_conflicting_columns(
        make_embeddings_df(spark, input_rows), "shard", "block", "score", "length"
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), k=3, shard_rows=2
    )
    assert rows(result_df) == [
        (0, 1, 9, 1.0),
        (0, 2, 11, 1.0),
        (0, 3, 12, 1.0),
        (50, 1, 51, -1.0),
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
