"""Approximate nearest neighbour search by cosine similarity, using one LSH forest of all vectors.

Every vector is hashed once. The trees are range-partitioned by hash key into shards of bounded
size, and a query is routed only to the shards that hold its subtrees. Within a shard, the
candidates are contiguous and are ranked by exact cosine similarity.

How far queries must ascend the trees depends on the data, so it is calibrated first: a small sample
of the queries is answered by brute force, in one pass over the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.hashing import hash_fraction
from kith.llm.arrays import to_list_array, splitmix64, concat_ranges
from kith.llm.prefix_forest import ShardDirectory, hash_keys, prefix_key_range
from kith.llm.tasks import map_batches, slice_batches
from kith.operators.joins import skew_join
from kith.operators.ranking import top_k_per_group
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save_with_count

TREES = 12
RECALL = 0.97
SHARD_ROWS = 16_384

# Sample size for the shard directory, which is sent to every task: 8 bytes per tree per vector.
DIRECTORY_ROWS = 65_536
CALIBRATION_QUERIES = 256

_SHARD_COMPONENTS = 1 << 22
_COMPONENTS_AT_ONCE = 1 << 16
_SCORES_AT_ONCE = 1 << 21
_FOUND = "query bigint, vec_id bigint, score double"


def _to_matrix(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(cells).to_numpy().reshape(len(cells), -1)


class _Vectors:
    """Vectors of equal dimension, scaled by powers of two, which is exact and prevents overflow."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        values = _to_matrix(rows["embedding"]).astype(float)
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)
        self.ids = rows["vec_id"].to_numpy()
        self.repeats = int(np.unique(self.ids, return_counts=True)[1].max())

    def nearest(
        self, span: slice, queries: _Vectors, query_indices: np.ndarray, k: int
    ) -> Iterator[dict]:
        """Yield each selected query's top rows in ``span``, enough to cover ``k`` distinct ids.

        A matrix product can round identical rows differently, so it is only used to shortlist
        candidates, which are then rescored individually.
        """
        values = self.values[span]
        norms = self.norms[span]
        limit = min(k * self.repeats, len(norms))
        for chunk in np.array_split(
            query_indices, math.ceil(len(query_indices) * len(norms) / _SCORES_AT_ONCE)
        ):
            approx_scores = queries.values[chunk] @ values.T / norms
            query_idx, row_idx = np.nonzero(
                approx_scores
                >= np.partition(approx_scores, -limit)[:, [-limit]] - 1e-11
            )
            query_idx = chunk[query_idx]
            row_idx = row_idx + span.start
            dot_products = np.einsum(
                "ij,ij->i", queries.values[query_idx], self.values[row_idx]
            )
            scores = dot_products / (queries.norms[query_idx] * self.norms[row_idx])
            order = np.lexsort((self.ids[row_idx], -scores, query_idx))
            top_idx = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < limit
            ]
            columns = (
                queries.ids[query_idx[top_idx]],
                self.ids[row_idx[top_idx]],
                scores[top_idx],
            )
            yield dict(zip(("query", "vec_id", "score"), columns))


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in slice_batches(batches, "embedding", _COMPONENTS_AT_ONCE):
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            yield dim.as_py(), batch.filter(pc.equal(dims, dim))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _with_hash_keys(vectors: DataFrame, trees: int) -> tuple[DataFrame, int]:
    """Add the LSH ``keys`` column, save the result and return it with its row count."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in _group_by_dimension(batches):
            keys = hash_keys(_Vectors(rows).values, trees).T.ravel()
            key_lists = to_list_array(keys, trees * np.arange(len(rows) + 1))
            yield {
                "vec_id": rows["vec_id"],
                "embedding": rows["embedding"],
                "keys": key_lists,
            }

    schema = f"{vectors.schema.toNullable().toDDL()}, keys array<bigint>"
    return save_with_count(map_batches(vectors, add_keys, schema))


def _deterministic_sample(hashed: DataFrame, size: int, max_rows: int) -> DataFrame:
    """Return a reproducible sample of at most ``max_rows`` from an input of ``size`` rows."""
    sample_key = F.expr(hash_fraction("vec_id", "keys"))
    return (
        hashed.filter(sample_key * size <= 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def _best(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    scored = aggregate_by(candidates, [query_col, "vec_id"], score="max(score)")
    return top_k_per_group(scored, [query_col], [F.desc("score"), "vec_id"], k)


def _find_exact_neighbours(index: DataFrame, probes: DataFrame, k: int) -> pa.Table:
    """Find the ``k`` nearest neighbours of a few calibration queries by brute force.

    Each row has the dimension (``length``), a query's ``keys`` and a neighbour's (``targets``).
    """
    query_table = probes.select("vec_id", "embedding").toArrow()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for dim, rows in _group_by_dimension(batches):
            if same_dim_queries := query_table.filter(
                pc.equal(pc.list_value_length(query_table["embedding"]), dim)
            ):
                full_span = slice(0, len(rows))
                query_indices = np.arange(len(same_dim_queries))
                yield from _Vectors(rows).nearest(
                    full_span, _Vectors(same_dim_queries), query_indices, k
                )

    pairs = _best(map_batches(index.drop("keys"), scan, _FOUND), "query", k)
    query_keys = probes.selectExpr(
        "vec_id AS query", "size(embedding) AS length", "keys"
    )
    target_keys = index.selectExpr(
        "vec_id", "size(embedding) AS length", "keys AS targets"
    )
    joined = target_keys.join(
        F.broadcast(pairs.join(query_keys, "query")), ["vec_id", "length"]
    )
    deduplicated = aggregate_by(
        joined, ["query", "vec_id", "length", "keys"], targets="min(targets)"
    )
    return deduplicated.filter("keys != targets").toArrow()


@dataclass(frozen=True)
class _ShardRouter:
    """Routes rows to shards. Each vector dimension has its own forest, described by a shard
    directory and the minimum number of directory entries that a query must cover."""

    forests: dict[int, tuple[ShardDirectory, float]]
    trees: int

    def _forest(self, dim: int) -> tuple[ShardDirectory, float]:
        return self.forests.get(dim) or (
            ShardDirectory(np.empty((self.trees, 0), int), 1, 1),
            1,
        )

    def route(self, batches: Iterator[pa.RecordBatch], asks: bool) -> Iterator[dict]:
        """Route vectors to one shard per tree, or queries (``asks``) to all their subtrees' shards."""
        for dim, rows in _group_by_dimension(batches):
            (directory, min_entries), keys = (
                self._forest(dim),
                _to_matrix(rows["keys"]).T,
            )
            key_ranges = (
                prefix_key_range(keys, directory.ascend(keys, min_entries))
                if asks
                else (keys, keys)
            )
            lowest, highest = (bound.ravel() for bound in key_ranges)
            shards, shard_counts = directory.shards_over(lowest, highest)
            if asks:
                shards = concat_ranges(shards, shard_counts)
                key_indices = np.repeat(np.arange(keys.size), shard_counts)
            else:
                salts = splitmix64(rows["vec_id"].to_numpy().view(np.uint64)).view(
                    np.int64
                )
                shards = shards + np.tile(salts, self.trees) % shard_counts
                key_indices = np.arange(keys.size)
            for start in range(0, len(key_indices), keys.size):
                chunk = key_indices[start : start + keys.size]
                yield {
                    **{
                        name: rows[name].take(chunk % len(rows))
                        for name in ("vec_id", "embedding")
                    },
                    "shard": (dim << 40) + shards[start : start + keys.size],
                    "lowest": lowest[chunk],
                    "highest": highest[chunk],
                }

    def routed(self, hashed: DataFrame, asks: bool) -> DataFrame:
        schema = f"{hashed.drop('keys').schema.toDDL()}, shard long, lowest long, highest long"
        rows = map_batches(hashed, partial(self.route, asks=asks), schema)
        return rows.withColumn("asks", F.lit(int(asks)))


def _build_router(
    sample: pa.Table,
    ground_truth: pa.Table,
    scale: float,
    k: int,
    recall: float,
    trees: int,
    rows: int,
) -> _ShardRouter:
    forests = {}
    for dim in pc.unique(sample["length"]).to_pylist():
        dim_sample, pairs = (
            table.filter(pc.field("length") == dim) for table in (sample, ground_truth)
        )
        shard_rows = min(rows, max(_SHARD_COMPONENTS // dim, 1))
        directory = ShardDirectory(_to_matrix(dim_sample["keys"]).T, scale, shard_rows)
        # This many entries guarantees that at least one tree has k distinct ids in its range.
        min_entries = (
            k * trees * np.unique(dim_sample["vec_id"], return_counts=True)[1].max()
        )
        if pairs:
            keys, targets = (
                _to_matrix(pairs[column]).T for column in ("keys", "targets")
            )
            required_entries = directory.entries_to_reach(keys, targets)
            min_entries = max(
                min_entries, np.quantile(required_entries, recall, method="higher")
            )
        forests[dim] = directory, min_entries if recall < 1 else math.inf
    return _ShardRouter(forests, trees)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + batch["asks"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(run_keys)) + 1, len(batch)]
        ):
            yield *divmod(run_keys[start], 2), batch[start:stop]


def _search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[dict]:
    """Buffer each shard's vectors, which must arrive first in key order, then stream its queries."""
    for _, runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
        vector_batches, shard = [], None
        for _, is_query, rows in runs:
            if not is_query:
                vector_batches.append(rows)
            elif vector_batches:
                table = pa.Table.from_batches(vector_batches)
                shard = shard or _Vectors(table)
                queries = _Vectors(rows)
                keys = table["lowest"]
                starts = np.searchsorted(keys, rows["lowest"])
                stops = np.searchsorted(keys, rows["highest"], "right")
                spans, span_ids = np.unique(
                    [starts, stops], axis=1, return_inverse=True
                )
                for span_id in np.flatnonzero(spans[0] < spans[1]):
                    query_indices = np.flatnonzero(span_ids == span_id)
                    yield from shard.nearest(
                        slice(*spans[:, span_id]), queries, query_indices, k
                    )


def route_to_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    trees: int,
    shard_rows: int,
) -> DataFrame:
    """Return the index and query rows to shuffle for a top-``k`` search, tagged with their shards.

    Identical vectors have identical scores, so only their ``k`` smallest ids can be returned and
    need indexing. Identical queries are deduplicated into one, identified by its embedding hash.
    """
    indexable = top_k_per_group(
        _filter_valid_vectors(vectors).distinct(), ["embedding"], ["vec_id"], k
    )
    index, num_vectors = _with_hash_keys(indexable.drop("position"), trees)
    distinct_queries = (
        _filter_valid_vectors(queries)
        .selectExpr("xxhash64(embedding) AS vec_id", "embedding")
        .distinct()
    )
    hashed_queries, num_queries = _with_hash_keys(distinct_queries, trees)
    index_keys = index.selectExpr("vec_id", "size(embedding) AS length", "keys")
    sample = _deterministic_sample(index_keys, num_vectors, DIRECTORY_ROWS).toArrow()
    ground_truth = _find_exact_neighbours(
        index,
        _deterministic_sample(hashed_queries, num_queries, CALIBRATION_QUERIES),
        k,
    )
    router = _build_router(
        sample,
        ground_truth,
        num_vectors / max(len(sample), 1),
        k,
        recall,
        trees,
        shard_rows,
    )
    return union_by_name(
        router.routed(index, asks=False), router.routed(hashed_queries, asks=True)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = RECALL,
    trees: int = TREES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate ``k`` nearest vectors.

    Both inputs have the columns ``vec_id, embedding``. ``score`` is the cosine similarity in double
    precision.

    The search covers all vectors. Shard boundaries come from a sample of ``DIRECTORY_ROWS`` rows,
    and the search depth is tuned on ``CALIBRATION_QUERIES`` queries to reach the target ``recall``.
    With a recall of 1, every query ascends to the root and the result is exact.

    Ties are broken by the smaller id. A query never matches its own id, and returns all other rows
    if there are fewer than ``k``. Rows are ignored if their id is null or their vector is null,
    empty, zero or has a null or non-finite component. Only vectors of equal dimension are compared.
    A duplicate id counts once, with its best score. Other columns are not read, and empty inputs
    return no rows.
    """
    if min(k, trees, shard_rows) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, trees and shard rows must be 1 or more, and the recall from 0 to 1"
        )
    routed_rows = route_to_shards(vectors, queries, k + 1, recall, trees, shard_rows)
    shards = routed_rows.repartition("shard").sortWithinPartitions(
        "shard", "asks", "lowest"
    )
    candidates = _best(
        map_batches(shards, partial(_search_shards, k=k + 1), _FOUND), "query", k + 1
    )
    query_hashes = _filter_valid_vectors(queries).selectExpr(
        "vec_id AS query_id", "xxhash64(embedding) AS query"
    )
    matches = skew_join(query_hashes.distinct(), candidates, "query", "inner").filter(
        "query_id != vec_id"
    )
    ranked = _best(matches, "query_id", k)
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return the recall@k of ``results`` against the brute-force nearest neighbours.

    Recall is 1 if there are no true neighbours.
    """
    join_keys = ["query_id", "vec_id"]
    ground_truth = nearest_neighbours(vectors, queries, k, recall=1, trees=1).select(
        *join_keys
    )
    with_hits = ground_truth.join(
        results.selectExpr(*join_keys, "1D AS hit"), join_keys, "left"
    )
    return aggregate_by(
        with_hits, [], recall="coalesce(avg(coalesce(hit, 0)), 1)"
    ).first()[0]
