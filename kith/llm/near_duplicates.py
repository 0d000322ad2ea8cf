"""Group near-duplicate documents using min-max hashing, verified against full shingle sets.

Min-max hashing (Ji et al., 2013) keeps both the smallest and the largest shingle under each
permutation, so a signature needs half the hash evaluations of plain MinHash and has slightly lower
variance. Documents that agree on a band of the signature share an LSH bucket.

Candidate pairs within a bucket are never materialized. Instead:

1. Documents with identical shingle sets are deduplicated.
2. Oversized buckets, which shared boilerplate can cause, are split by their members' rarest
   shingles (prefix filtering).
3. Each set is compared with one central candidate, its pivot (the ``home`` column). This resolves
   a cluster of close copies of any size in linear time.
4. The remaining candidates are compared in tiles (pairs of blocks) of bounded size, each of which
   returns a spanning forest of its matches.
5. If that would take many tiles per set, a sample of the tiles is processed first. Sets that these
   connect need no further comparison, so documents generated from one template cost a few rounds
   of linear work.

None of these steps introduces false negatives. Only LSH banding can, with probability under
``MISS`` for a pair exactly at the threshold and far less above it.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.hashing import hash_bucket, hash_fraction
from kith.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    offsets_to_sequence_ids,
)
from kith.llm.tasks import map_slices
from kith.llm.words import SHINGLE_WORDS, HashSequences, hash_shingles, words
from kith.operators.components import find_components
from kith.operators.joins import skew_join, with_group_size
from kith.operators.links import PAIR_KEY
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.sieve import build_bloom_filter, apply_bloom_filter
from kith.sources.scratch import (
    delete_saved_tables,
    save,
    save_with_count,
    save_with_metrics,
)

PERCENT = 75
MISS = 4e-6
MAX_BANDS = 128
CROWD = 512
BLOCK_SETS = 256

# Stop sampling once processing all remaining tiles costs at most this many sampled rounds.
_LAST_ROUND = 3

# A set uses one unit of block capacity (the `places` column) per this many shingles.
_SHINGLES_PER_PLACE = 1024
_COLUMNS_AT_ONCE = 4096

# Composite key that distinguishes rows even when ids are null or duplicated.
_ROW_KEY = {
    "row_id": "coalesce(bigint(doc_id), 0)",
    "row_hash": "xxhash64(doc_id, text)",
}
_FINGERPRINT = ["sum_a", "sum_b"]
_SIGNED = (
    "doc_id bigint, row_id bigint, row_hash bigint, n_shingles bigint, "
    "sum_a bigint, sum_b bigint, buckets array<bigint>"
)


def choose_lsh_params(percent: int) -> tuple[int, int]:
    """Return ``(bands, rows)`` with the most rows per band that meets the ``MISS`` bound.

    The number of bands is even and at most ``MAX_BANDS``.
    """
    if not 10 <= percent <= 100:
        raise ValueError("the similarity must be from 10 to 100 percent")
    candidates = (
        (bands, rows)
        for rows in range(16, 0, -1)
        for bands in range(2, MAX_BANDS + 1, 2)
    )
    return next(
        (bands, rows)
        for bands, rows in candidates
        if bands * rows <= 3 * MAX_BANDS
        and (1 - (percent / 100) ** rows) ** bands <= MISS
    )


def min_max_signatures(sets: HashSequences, num_permutations: int) -> np.ndarray:
    """Return one signature column per non-empty set: all permutation minima, then all maxima.

    Multiplying by an odd number permutes the odd 32-bit integers.
    """
    odd_hashes = sets.values.astype(np.uint32) | 1
    starts = sets.bounds[:-1][sets.sizes > 0]
    factors = (
        splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.empty((2 * num_permutations, len(starts)), np.uint32)
    for i, factor in enumerate(factors):
        permuted = odd_hashes * factor
        signatures[i] = np.minimum.reduceat(permuted, starts)
        signatures[num_permutations + i] = np.maximum.reduceat(permuted, starts)
    return signatures


def band_keys(sets: HashSequences, bands: int, rows: int) -> np.ndarray:
    """Return one row of LSH bucket keys per non-empty set.

    The minimum and maximum of a permutation fall in different bands.
    """
    signatures = min_max_signatures(sets, bands * rows // 2)
    keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
    for row in range(rows):
        keys = splitmix64(keys + signatures[row::rows])
    return keys.T


def _compute_signatures(
    batch: pa.RecordBatch, width: int, bands: int, rows: int
) -> dict[str, object]:
    sets = hash_shingles(words(batch["text"]), width).distinct()
    keys = band_keys(sets, bands, rows).ravel().view(np.int64)
    prefix_sums = [
        lengths_to_offsets(hashes.view(np.int64))
        for hashes in (sets.values, splitmix64(sets.values))
    ]
    return {
        **{name: batch[name] for name in ("doc_id", *_ROW_KEY)},
        "n_shingles": sets.sizes,
        **{
            name: np.diff(cumsum[sets.bounds])
            for name, cumsum in zip(_FINGERPRINT, prefix_sums)
        },
        "buckets": to_list_array(keys, lengths_to_offsets(bands * (sets.sizes > 0))),
    }


def _compute_shingle_sets(batch: pa.RecordBatch, width: int) -> dict[str, object]:
    values, offsets = hash_shingles(words(batch["text"]), width).distinct()
    return {
        "set_no": batch["set_no"],
        "shingles": to_list_array(values.view(np.int64), offsets),
    }


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the rows whose ``bucket`` has more than one member, and add the bucket ``size``."""
    sizes = aggregate_by(members, "bucket", size="count(*)").filter("size > 1")
    return skew_join(members, sizes, "bucket", "inner")


def _split_oversized_buckets(
    members: DataFrame, sets: DataFrame, percent: int, crowd: int
) -> DataFrame:
    """Replace buckets larger than ``crowd`` with one bucket per rare shingle of their members.

    This is prefix filtering: matching sets share at least ``needed`` shingles, so they still share
    one after each drops its ``needed - 1`` most frequent. That removes boilerplate shingles.
    """
    sets_to_split = sets.join(
        members.filter(f"size > {crowd}").select("set_no"), "set_no", "left_semi"
    )
    shingles = sets_to_split.selectExpr(
        "set_no",
        f"({percent}L * size(shingles) + 99) DIV 100 AS needed",
        "explode(shingles) AS bucket",
    )
    ranked = aggregate_by(
        _drop_singleton_buckets(shingles),
        ["set_no", "needed"],
        rare="sort_array(collect_list(struct(size, bucket)))",
    )
    prefix_expr = "slice(rare.bucket, 1, greatest(size(rare) - needed + 1, 0))"
    rebucketed = ranked.selectExpr("set_no", f"explode({prefix_expr}) AS bucket")
    return union_by_name(
        members.filter(f"size <= {crowd}"), _drop_singleton_buckets(rebucketed)
    )


def _compare_with_pivots(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Assign each set a pivot (``home``) and return ``set_no, home, places, group_no``.

    ``group_no`` is the pivot if the set matches it, and null otherwise. Sets that share buckets
    with more sets are more central and are preferred as pivots.
    """
    weights = aggregate_by(members, "set_no", weight="sum(size)")
    bucket_pivots = aggregate_by(
        members.join(weights, "set_no"), "bucket", head="max(struct(weight, set_no))"
    )
    candidates = skew_join(members, bucket_pivots, "bucket", "inner")
    centres = save(aggregate_by(candidates, "set_no", centre="max(head).set_no"))
    pivots = skew_join(centres, centres.toDF("centre", "home"), "centre", "inner")
    pairs = skew_join(
        pivots.join(sets, "set_no"), sets.toDF("home", "theirs"), "home", "inner"
    )
    is_match = (
        f"set_no = home OR {100 + percent}L * size(array_intersect(shingles, theirs)) "
        f">= {percent}L * (size(shingles) + size(theirs))"
    )
    capacity_expr = f"ceil(size(shingles) / {_SHINGLES_PER_PLACE})"
    group_expr = f"if({is_match}, home, NULL) AS group_no"
    return save(
        pairs.selectExpr("set_no", "home", f"{capacity_expr} AS places", group_expr),
        replacing=centres,
    )


def _tiles(members: DataFrame, homes: DataFrame, block_sets: int) -> DataFrame:
    """Return ``set_no, tile`` such that sets sharing a bucket share a tile, unless in one group.

    Each group forms a partition (``camp``), as do the ungrouped sets of each pivot. Partitions are
    hashed into blocks, and a tile is a pair of blocks. A set is only paired with the partitions
    that contain a set from one of its buckets.
    """
    partitioned = homes.selectExpr(
        "set_no", "places", "coalesce(2 * group_no + 1, 2 * home) AS camp"
    )
    block_counts = aggregate_by(
        partitioned, "camp", blocks=f"least(count(*), ceil(sum(places) / {block_sets}))"
    )
    assigned = members.join(
        skew_join(partitioned, block_counts, "camp", "inner"), "set_no"
    )
    bucket_partitions = assigned.selectExpr(
        "bucket", "camp AS other", "blocks AS other_blocks"
    ).distinct()
    block_expr = f"xxhash64(camp, {hash_bucket('blocks', 'set_no')})"
    block_pairs = (
        skew_join(assigned, bucket_partitions, "bucket", "inner")
        .filter("camp != other OR camp % 2 = 0")
        .selectExpr("set_no", f"{block_expr} AS block", "other", "other_blocks")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, other_blocks - 1)) AS number")
    )
    pair_expr = "block, xxhash64(other, number)"
    return block_pairs.selectExpr(
        "set_no", f"xxhash64(least({pair_expr}), greatest({pair_expr})) AS tile"
    )


def _sample_tiles(tiles: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample whole tiles that together hold about ``share`` of the set-to-tile assignments."""
    sample_key = hash_fraction(seed, "tile")
    cutoff = aggregate_by(
        tiles, [], last=f"approx_percentile({sample_key}, {share}D)"
    ).first()[0]
    return tiles.filter(f"{sample_key} <= {cutoff}D")


def _pairwise_intersection_sizes(sets: HashSequences) -> np.ndarray:
    """Return the pairwise intersection sizes, counting only shingles found in multiple sets."""
    order = np.argsort(sets.values)
    frequencies = np.unique(sets.values[order], return_counts=True)[1]
    set_indices = offsets_to_sequence_ids(sets.bounds)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    offsets = lengths_to_offsets(frequencies[frequencies > 1])
    num_sets = len(sets.sizes)
    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(offsets) - 1, _COLUMNS_AT_ONCE):
        chunk = offsets[start : start + _COLUMNS_AT_ONCE + 1]
        incidence = np.zeros((num_sets, len(chunk) - 1), np.float32)
        incidence[set_indices[chunk[0] : chunk[-1]], offsets_to_sequence_ids(chunk)] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges linking each set to the first set of its connected component in the tile."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    intersections = _pairwise_intersection_sizes(
        HashSequences(
            pc.list_flatten(tile["shingles"]).to_numpy(), lengths_to_offsets(sizes)
        )
    )
    is_match = 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
    roots, prev_roots = np.arange(len(sizes)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = roots[np.where(is_match, roots, roots[:, None]).min(axis=1)]
        roots = np.minimum(roots, prev_roots)
    set_ids = tile["set_no"].to_numpy()
    is_non_root = set_ids != set_ids[roots]
    return pa.table(
        {"set_no": set_ids[is_non_root], "home": set_ids[roots][is_non_root]}
    )


def _links_in(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    tile_sets = tiles.join(sets, "set_no")
    schema = "set_no bigint, home bigint"
    return tile_sets.groupBy("tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, percent), schema
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the ``groups`` that ``links`` connect and return ``set_no, group_no``.

    Both inputs map many sets to few roots. Each set therefore keeps one of its roots as its anchor,
    and connected components only runs on the edges between roots.
    """
    edges = (
        groups.filter("set_no != group_no")
        .selectExpr("set_no", "group_no AS root")
        .union(links)
    )
    set_roots = save(edges.selectExpr("explode(array(set_no, root)) AS set_no", "root"))
    anchors = aggregate_by(set_roots, "set_no", anchor="min(root)")
    root_edges = skew_join(set_roots, anchors, "set_no", "inner").filter(
        "root != anchor"
    )
    pairs = save(root_edges.select("root", "anchor").toDF(*PAIR_KEY))
    components = find_components(pairs).selectExpr("user_id AS anchor", "component_id")
    delete_saved_tables(pairs)
    labelled = skew_join(anchors, components, "anchor")
    return labelled.selectExpr("set_no", "coalesce(component_id, anchor) AS group_no")


def _update_groups(homes: DataFrame, groups: DataFrame, block_sets: int) -> DataFrame:
    """Update each set's pivot and group from ``groups``. A small group that excludes the set's
    pivot is not worth its own partition. Connected pivots merge so ungrouped sets share blocks.
    """
    sized_groups = with_group_size(groups, "group_no", "size")
    regrouped = homes.drop("group_no").join(sized_groups, "set_no", "left")
    joined = skew_join(
        regrouped, groups.selectExpr("set_no AS home", "group_no AS home_group"), "home"
    )
    group_expr = f"if(group_no = home_group OR 2 * size > {block_sets}, group_no, NULL) AS group_no"
    return joined.selectExpr(
        "set_no", "coalesce(home_group, home) AS home", "places", group_expr
    )


def _cluster_bucket_members(
    members: DataFrame, sets: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Return ``set_no, group_no`` for the sets that match another set in one of their buckets.

    Sampling starts at about one tile assignment per set, and doubles whenever the previous round
    eliminated few assignments. All remaining tiles are processed once few are left or a round
    connects nothing. At most one tile per task counts as few, since another round could not
    shorten any task.
    """
    num_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = pivots = _compare_with_pivots(members, sets, percent)
    connected_counts = [-2, -1]
    samples_per_set = 1
    prev_assignments = math.inf
    for iteration in count():
        tiles, metrics = save_with_metrics(
            _tiles(members, pivots, block_sets),
            seats="count(*)",
            n="approx_count_distinct(set_no)",
        )
        num_assignments = metrics["seats"]
        num_sets = metrics["n"]
        samples_per_set = samples_per_set * (
            1 if num_assignments < 0.75 * prev_assignments else 2
        )
        prev_assignments = num_assignments
        stop_threshold = max(
            _LAST_ROUND * samples_per_set * num_sets, 2 * block_sets * num_tasks
        )
        if (
            num_assignments <= stop_threshold
            or connected_counts[-1] == connected_counts[-2]
        ):
            break
        links = _links_in(
            _sample_tiles(
                tiles, samples_per_set * num_sets / num_assignments, iteration
            ),
            sets,
            percent,
        )
        groups, num_connected = save_with_count(
            _merged(groups, links), tiles, "set_no != group_no"
        )
        pivots = save(_update_groups(pivots, groups, block_sets), replacing=pivots)
        connected_counts.append(num_connected)
    final_groups = save(_merged(groups, _links_in(tiles, sets, percent)))
    delete_saved_tables(tiles, groups, pivots)
    return final_groups


def _find_connected_components(
    texts: DataFrame,
    distinct_sets: DataFrame,
    percent: int,
    width: int,
    crowd: int,
    block_sets: int,
) -> DataFrame:
    """Return ``set_no, group_no`` for the distinct sets that match at least one other set."""
    members, num_oversized_rows = save_with_count(
        _drop_singleton_buckets(
            distinct_sets.selectExpr("set_no", "explode(buckets) AS bucket")
        ),
        where=f"size > {crowd}",
    )
    candidate_keys = save(
        distinct_sets.join(members, "set_no", "left_semi").select("set_no", *_ROW_KEY)
    )
    prefiltered = apply_bloom_filter(
        texts, "row_hash", build_bloom_filter(candidate_keys, "row_hash")
    )
    candidate_texts = aggregate_by(
        skew_join(prefiltered, candidate_keys, list(_ROW_KEY), "inner"),
        "set_no",
        text="first(text)",
    )
    schema = "set_no bigint, shingles array<bigint>"
    sets = save(
        map_slices(
            candidate_texts, "text", partial(_compute_shingle_sets, width=width), schema
        ),
        candidate_keys,
    )
    if num_oversized_rows:
        members = save(
            _split_oversized_buckets(members, sets, percent, crowd), replacing=members
        )
    groups = _cluster_bucket_members(members, sets, percent, block_sets)
    delete_saved_tables(members, sets)
    return groups


def _assign_duplicate_groups(
    docs: DataFrame, percent: int, width: int, crowd: int, block_sets: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and group representative (``first``)."""
    bands, rows = choose_lsh_params(percent)
    key_exprs = [f"{expr} AS {name}" for name, expr in _ROW_KEY.items()]
    texts = docs.selectExpr(*key_exprs, "bigint(doc_id) AS doc_id", "text")
    signature_fn = partial(_compute_signatures, width=width, bands=bands, rows=rows)
    signatures = save(map_slices(texts, "text", signature_fn, _SIGNED))
    sort_key = "struct(doc_id IS NULL AS nameless, doc_id, row_id, row_hash)"
    distinct_sets = aggregate_by(
        signatures.filter("n_shingles > 0"),
        _FINGERPRINT,
        first=f"min({sort_key})",
        buckets="first(buckets)",
    )
    set_id_expr = "monotonically_increasing_id() AS set_no"
    distinct_sets = save(
        distinct_sets.selectExpr("*", "first.row_id", "first.row_hash", set_id_expr)
    )
    groups = _find_connected_components(
        texts, distinct_sets, percent, width, crowd, block_sets
    )
    representatives = aggregate_by(
        distinct_sets.join(groups, "set_no"), "group_no", leader="min(first)"
    )
    labelled_sets = distinct_sets.join(
        skew_join(groups, representatives, "group_no", "inner"), "set_no", "left"
    )
    labelled_docs = skew_join(
        signatures, labelled_sets.select(*_FINGERPRINT, "first", "leader"), _FINGERPRINT
    )
    representative_expr = f"coalesce(leader, first, {sort_key}) AS first"
    return labelled_docs.selectExpr(
        *_ROW_KEY, "doc_id", "n_shingles", representative_expr
    )


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = PERCENT,
    width: int = SHINGLE_WORDS,
    crowd: int = CROWD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``width`` words, or a single shingle of all its words if it has fewer. Two sets match
    when their Jaccard similarity is at least ``percent`` percent, inclusive. ``component_id`` is
    the smallest id in the connected component. ``crowd`` (the bucket size above which buckets are
    split) and ``block_sets`` (the target block size) affect performance only.

    A null or blank text has no shingles and forms its own group. Long texts are not truncated.
    Rows with a duplicate or null id are each grouped by their own text; a null id is kept only if
    its group has no other id. Other columns are not read, and empty input returns no rows.
    """
    assignments = _assign_duplicate_groups(docs, percent, width, crowd, block_sets)
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of ``near_duplicate_groups``.

    The row with the smallest id is kept. Rows with the same id and text are deduplicated. Rows that
    the Bloom filter shows to be unaffected bypass the shuffle.
    """
    assignments = _assign_duplicate_groups(docs, percent, width, CROWD, BLOCK_SETS)
    is_dropped = "any(row_id != first.row_id OR row_hash != first.row_hash)"
    row_status = aggregate_by(
        assignments, list(_ROW_KEY), dropped=is_dropped, copies="count(*)"
    )
    affected = save(row_status.filter("dropped OR copies > 1"))
    key_cols = [F.expr(expr).alias(name) for name, expr in _ROW_KEY.items()]
    keyed = docs.select(*key_cols, F.struct("*").alias("row"))
    bloom_filter = build_bloom_filter(affected, "row_hash")
    deduplicated = apply_bloom_filter(keyed, "row_hash", bloom_filter).dropDuplicates(
        list(_ROW_KEY)
    )
    retained = deduplicated.join(
        affected.filter("dropped"), list(_ROW_KEY), "left_anti"
    )
    return union_by_name(
        apply_bloom_filter(keyed, "row_hash", bloom_filter, passing=False), retained
    ).select("row.*")
