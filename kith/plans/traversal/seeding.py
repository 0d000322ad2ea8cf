"""Select the campaign seed users with the widest combined reach, using greedy maximum coverage.

A user's marginal gain never increases as other seeds are selected, so one pass over the links can
select several seeds. Each pass counts the audience overlap among the top few candidates, then
selects from them for as long as one still beats the best gain any non-candidate had before the
pass. The result is the same as selecting one seed per pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kith.operators.joins import skew_join
from kith.operators.links import filter_valid_links
from kith.operators.relational import aggregate_by
from kith.sources.scratch import delete_saved_tables, save

DEFAULT_NUM_SEEDS = 50

# The overlap histogram for n candidates has at most 2**n rows, regardless of audience size.
DEFAULT_NUM_CANDIDATES = 18

_SELECTED_SEEDS_SCHEMA = pa.schema(
    {"position": pa.int32(), "user_id": pa.int64(), "new_reach": pa.int64()}
)


def _build_reach_pairs(rows: DataFrame) -> DataFrame:
    """Return ``user_id, listener`` pairs: linked users reach themselves and those who list them."""
    stack_args = "user_id, user_id, friend_id, friend_id, friend_id, user_id"
    return (
        filter_valid_links(rows)
        .selectExpr(f"stack(3, {stack_args}) AS (user_id, listener)")
        .distinct()
    )


def _build_coverage_masks(reach_pairs: DataFrame, leaders: Sequence[int]) -> DataFrame:
    """Return ``listener, heard``, where ``heard`` is a bitmask of the ``leaders`` reaching them."""
    bit_entries = ", ".join(
        f"{candidate}L, {1 << bit}" for bit, candidate in enumerate(leaders)
    )
    candidate_pairs = reach_pairs.filter(F.col("user_id").isin(leaders))
    return aggregate_by(
        candidate_pairs, "listener", heard=f"bit_or(map({bit_entries})[user_id])"
    )


def _select_greedy_batch(
    coverage_masks: DataFrame, leaders: Sequence[int], runner_up: Row | None
) -> Iterator[tuple[int, int]]:
    """Yield ``(seed, gain)`` until ``runner_up``, the best non-candidate, might rank higher."""
    histogram = aggregate_by(coverage_masks, "heard", listeners="count(*)").toArrow()
    masks, uncovered_counts = (column.to_numpy() for column in histogram.columns)
    coverage = {candidate: masks >> bit & 1 for bit, candidate in enumerate(leaders)}
    while uncovered_counts.any():
        gains = {
            candidate: int(covered @ uncovered_counts)
            for candidate, covered in coverage.items()
        }
        seed = min(leaders, key=lambda candidate: (-gains[candidate], candidate))
        if runner_up and (-runner_up.reach, runner_up.user_id) < (-gains[seed], seed):
            return
        yield seed, gains[seed]
        uncovered_counts = uncovered_counts * (1 - coverage[seed])


def select_campaign_seeds(
    rows: DataFrame,
    num_seeds: int = DEFAULT_NUM_SEEDS,
    leaders: int = DEFAULT_NUM_CANDIDATES,
) -> DataFrame:
    """Return ``position, user_id, reach, new_reach, total_reach`` for up to ``num_seeds`` users.

    Each seed is the user who reaches the most users not covered by earlier seeds, with ties broken
    by the smaller id. A seed may itself already be covered. Selection stops early once every linked
    user is covered. ``leaders`` is the number of candidates per pass and does not affect the result.
    """
    uncovered_pairs = save(_build_reach_pairs(rows))
    reach = gains = save(aggregate_by(uncovered_pairs, "user_id", reach="count(*)"))
    selected: dict[int, int] = {}
    while len(selected) < num_seeds:
        top_rows = gains.orderBy(F.desc("reach"), "user_id").take(leaders + 1)
        if not top_rows:
            break
        candidates = [row.user_id for row in top_rows[:leaders]]
        coverage_masks = save(_build_coverage_masks(uncovered_pairs, candidates))
        batch = _select_greedy_batch(
            coverage_masks,
            candidates,
            top_rows[leaders] if len(top_rows) > leaders else None,
        )
        selected.update(islice(batch, num_seeds - len(selected)))
        if len(selected) < num_seeds:
            selected_mask = sum(
                1 << bit
                for bit, candidate in enumerate(candidates)
                if candidate in selected
            )
            covered = coverage_masks.filter(f"heard & {selected_mask} != 0").select(
                "listener"
            )
            uncovered_pairs = save(
                skew_join(uncovered_pairs, covered, "listener", "left_anti"),
                uncovered_pairs,
            )
            gains = aggregate_by(uncovered_pairs, "user_id", reach="count(*)")
        delete_saved_tables(coverage_masks)
    delete_saved_tables(uncovered_pairs)
    seed_table = pa.table(
        [range(1, len(selected) + 1), [*selected], [*selected.values()]],
        schema=_SELECTED_SEEDS_SCHEMA,
    )
    cumulative_reach = pa.array(np.cumsum(seed_table["new_reach"].to_numpy()))
    seeds = rows.sparkSession.createDataFrame(
        seed_table.append_column("total_reach", cumulative_reach)
    )
    result = reach.filter(F.col("user_id").isin([*selected])).join(seeds, "user_id")
    return result.select(
        "position", "user_id", "reach", "new_reach", "total_reach"
    ).sort("position")
