"""Connected components in a number of iterations logarithmic in the component size.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the
member of its neighbourhood with the lowest hash. The graph shrinks by a constant factor per
iteration, so a long chain needs no more iterations than a dense cluster, and only the first few
process much data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join, join_pair_endpoints
from kith.operators.links import PAIR_KEY, to_bidirectional_links, canonical_pair_exprs
from kith.operators.relational import aggregate_by
from kith.sources.scratch import delete_saved_tables, save, save_with_count


def _choose_leaders(pairs: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    min_hash_friend = f"min_by(friend_id, xxhash64({seed}, friend_id))"
    is_own_leader = f"xxhash64({seed}, user_id) < xxhash64({seed}, lowest)"
    return aggregate_by(
        to_bidirectional_links(pairs), [*scope, "user_id"], lowest=min_hash_friend
    ).selectExpr(*scope, "user_id", f"if({is_own_leader}, user_id, lowest) AS leader")


def _contract_edges(
    pairs: DataFrame, leaders: DataFrame, scope: Sequence[str]
) -> DataFrame:
    cross_edges = join_pair_endpoints(pairs, leaders, "inner", scope).filter(
        "leader_a != leader_b"
    )
    return cross_edges.selectExpr(
        *scope, *canonical_pair_exprs("leader_a", "leader_b")
    ).distinct()


def _follow(
    leaders: DataFrame, next_leaders: DataFrame, scope: Sequence[str]
) -> DataFrame:
    leader_roots = next_leaders.selectExpr(
        *scope, "user_id AS leader", "leader AS root"
    )
    return skew_join(leaders, leader_roots, [*scope, "leader"]).selectExpr(
        *scope, "user_id", "coalesce(root, leader) AS leader"
    )


def find_components(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``user_id, component_id, component_size`` for every id in ``pairs``.

    ``component_id`` is the component's smallest id. Rows with different values in the ``scope``
    columns belong to separate graphs, which are all processed together. ``pairs`` is read twice.
    """
    pairs = pairs.selectExpr(*scope, *PAIR_KEY)
    leader_maps: list[DataFrame] = []
    edges_remaining = True
    while edges_remaining:
        leader_maps.append(save(_choose_leaders(pairs, scope, seed=len(leader_maps))))
        pairs, edges_remaining = save_with_count(
            _contract_edges(pairs, leader_maps[-1], scope), replacing=pairs
        )
    roots = leader_maps[-1]
    for leaders in reversed(leader_maps[:-1]):
        roots = _follow(leaders, roots, scope)
    roots = save(roots)
    delete_saved_tables(pairs, *leader_maps)
    key = [*scope, "leader"]
    components = aggregate_by(
        roots, key, component_id="min(user_id)", component_size="count(*)"
    )
    return skew_join(roots, components, key, "inner").drop("leader")
