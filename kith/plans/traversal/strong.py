"""Find strongly connected components (SCCs) and classify each relative to the largest.

Friends are mutually reachable, so each friendship component is first contracted to one node, which
leaves only one-way links. Min-label propagation then gives every node two labels: the lowest-ranked
node, in a pseudorandom order, among those that reach it and among those that it reaches. If both
labels are the same node, it belongs to that node's SCC. Links between nodes with different labels
cannot be on a cycle and are dropped, and the process repeats on the remaining graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.components import find_components
from kith.operators.joins import skew_join, join_pair_endpoints, skew_join_user
from kith.operators.links import (
    LINK_KEY,
    PAIR_KEY,
    to_bidirectional_links,
    build_link_pairs,
)
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save, save_with_count, save_with_metrics


def _propagate_min_labels(links: DataFrame, favourite: int | None = None) -> DataFrame:
    """Return ``user_id, upstream, downstream`` labels per node, ranking ``favourite`` first.

    A node receives messages from its current label node as well as its neighbours (pointer
    jumping), so a long chain converges in far fewer iterations than it has links.
    """
    rank_expr = "xxhash64(origin)"
    if favourite is not None:
        rank_expr = f"if(origin = {favourite}, {-(2**63)}, {rank_expr})"
    node_key = ["forward", "user_id"]
    min_label_expr = f"min_by(origin, {rank_expr})"
    edges = links.selectExpr(
        "stack(2, true, user_id, friend_id, false, friend_id, user_id)"
        " AS (forward, user_id, listener)"
    )
    messages = edges.selectExpr(
        "forward",
        "stack(3, user_id, user_id, listener, listener, listener, user_id) AS (user_id, origin)",
    )
    labels, previous_metrics = None, None
    while True:
        labels, metrics = save_with_metrics(
            aggregate_by(messages, node_key, origin=min_label_expr),
            labels,
            ranks=f"sum(cast({rank_expr} AS decimal(38)))",
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
        shortcuts = labels.selectExpr(
            "forward", "origin AS user_id", "user_id AS listener"
        )
        messages = skew_join(
            union_by_name(edges, shortcuts), labels, node_key, "inner"
        ).selectExpr("forward", "listener AS user_id", "origin")
    return aggregate_by(
        labels,
        "user_id",
        upstream="max(if(forward, origin, NULL))",
        downstream="max(if(forward, NULL, origin))",
    )


def _find_cycle_roots(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``user_id, root`` for at least every node on a cycle; SCC members share a root."""
    resolved = []
    while True:
        resolved.append(labels.filter("upstream = downstream"))
        labelled_links = join_pair_endpoints(
            links.toDF(*PAIR_KEY), labels.filter("upstream != downstream"), "inner"
        )
        unresolved_links = labelled_links.filter(
            "upstream_a = upstream_b AND downstream_a = downstream_b"
        )
        links, remaining_count = save_with_count(
            unresolved_links.selectExpr(*PAIR_KEY).toDF(*LINK_KEY)
        )
        if not remaining_count:
            return union_by_name(*resolved).selectExpr("user_id", "upstream AS root")
        labels = _propagate_min_labels(links)


def _largest(components: DataFrame) -> int:
    top_row = components.orderBy(F.desc("component_size"), "component_id").first()
    return top_row["component_id"] if top_row else 0


def strong_components(links: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, component_size, placement`` for every id in a link.

    ``placement`` is ``core`` for users in the largest component, ``in`` for users who can reach it,
    ``out`` for users reachable from it, and ``apart`` otherwise.
    """
    pairs = save(build_link_pairs(links))
    friend_components = find_components(pairs.filter("a_lists_b AND b_lists_a"))
    users = to_bidirectional_links(pairs).select("user_id").distinct()
    members = save(
        users.join(friend_components, "user_id", "left").selectExpr(
            "user_id",
            "coalesce(component_id, user_id) AS component_id",
            "component_size",
        )
    )
    nodes = members.selectExpr("user_id", "component_id AS node")
    one_way_links = join_pair_endpoints(
        pairs.filter("a_lists_b != b_lists_a"), nodes, "inner"
    ).selectExpr(
        "if(a_lists_b, node_a, node_b) AS user_id",
        "if(a_lists_b, node_b, node_a) AS friend_id",
    )
    contracted_links = save(one_way_links.filter("user_id != friend_id").distinct())

    # The largest friendship component is usually in the core, in which case one label propagation
    # serves both SCC detection and placement.
    pivot = _largest(members)
    labels = _propagate_min_labels(contracted_links, favourite=pivot)
    user_roots = skew_join_user(
        nodes, _find_cycle_roots(contracted_links, labels), "node"
    )
    user_roots = save(
        user_roots.selectExpr("user_id", "node", "coalesce(root, node) AS root")
    )
    components = aggregate_by(
        user_roots, "root", component_id="min(user_id)", component_size="count(*)"
    )
    core_id = _largest(components)
    if components.filter(f"component_id = {core_id} AND root = {pivot}").isEmpty():
        pivot = core_id
        labels = _propagate_min_labels(contracted_links, favourite=core_id)

    labelled_users = skew_join_user(
        skew_join(user_roots, components, "root", "inner"), labels, "node"
    )
    return labelled_users.selectExpr(
        "user_id",
        "component_id",
        "component_size",
        f"CASE WHEN component_id = {core_id} THEN 'core' WHEN downstream = {pivot} THEN 'in'"
        f" WHEN upstream = {pivot} THEN 'out' ELSE 'apart' END AS placement",
    )
