"""Count the defects in an adjacency export that the reports would skip or repair."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.links import canonical_pair_exprs
from kith.operators.relational import aggregate_by, cross_join_single_rows
from kith.sources.adjacency import parse_adjacency_links, summarize_adjacency
from kith.sources.scratch import save


def audit_adjacency(lines: DataFrame) -> DataFrame:
    """Return ``defect, occurrences`` for each of the seven defect types, including zero counts."""
    parsed_lines = save(summarize_adjacency(lines))
    valid_lines = parsed_lines.filter("status = 'ok'")
    line_metrics = aggregate_by(
        parsed_lines,
        [],
        bad_owner="count_if(status = 'bad_owner')",
        extra_fields="count_if(status = 'extra_fields')",
        tokens="coalesce(sum(tokens), 0)",
    )
    lines_per_owner = aggregate_by(valid_lines, "user_id", lines="count(*)")
    owner_metrics = aggregate_by(
        lines_per_owner, [], repeated_owner="count_if(lines > 1)"
    )
    pair_counts = aggregate_by(
        parse_adjacency_links(lines),
        canonical_pair_exprs(),
        forth="count_if(user_id <= friend_id)",
        back="count_if(user_id > friend_id)",
    )
    link_metrics = aggregate_by(
        pair_counts,
        [],
        ids="coalesce(sum(forth + back), 0)",
        repeated_link="count_if(forth > 1) + count_if(back > 1)",
        self_link="count_if(user_a = user_b)",
        one_way_link="count_if(user_a != user_b AND least(forth, back) = 0)",
    )
    metrics = cross_join_single_rows(line_metrics, owner_metrics, link_metrics)
    defect_counts = metrics.selectExpr(
        "* EXCEPT (tokens, ids)", "tokens - ids AS bad_friend"
    )
    return defect_counts.unpivot([], None, "defect", "occurrences")
