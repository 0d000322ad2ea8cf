"""Check that the reports avoid redundant parsing and scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kith.operators.lists import SHARD_SIZE_SETTING, FriendLists
from kith.plans.reports import content
from kith.sources import adjacency
from tests.support.compare import rows
from tests.support.networks import make_clique_links, make_links_df
from tests.support.sessions import configured, measure_rows_read
from tests.test_reports import EXPECTED_REPORTS, ADJACENCY_LISTS, run_all_reports


def test_each_parser_reads_input_once_and_leaves_nothing_cached(
    spark, tmp_path, monkeypatch
):
    original_read_lines = adjacency.read_lines
    line_counter = spark.sparkContext.accumulator(0)
    count_line_udf = F.udf(
        lambda _: line_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        adjacency,
        "read_lines",
        lambda *args: original_read_lines(*args).filter(count_line_udf("line")),
    )
    # Add synthetic malformed lines.
    adjacency_lists = ADJACENCY_LISTS | {
        "x": "0,1",
        "": "",
        20: "none,,",
        21: ",".join(["99"] * 3000),
    }
    initial_cached_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert run_all_reports(spark, tmp_path, adjacency_lists) == EXPECTED_REPORTS
    assert line_counter.value == 2 * len(adjacency_lists)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_cached_count


def test_non_hub_pairs_are_ranked_in_one_scan(spark):
    friend_lists = FriendLists.of(make_links_df(spark, make_clique_links(range(30))))
    overlap = friend_lists.friend_overlap().saved()
    actual, rows_read = measure_rows_read(
        spark, lambda: content.top_mutual_pairs(friend_lists, 2, overlap).collect()
    )
    assert [row[:4] for row in actual] == [(1, 0, 1, 28), (2, 0, 2, 28)]
    assert rows_read == overlap.pieces.count()


@pytest.mark.parametrize("k", [2, 12])
def test_hub_and_non_hub_pairs_are_ranked_together(spark, k):
    edge_case_links = [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, None),
        (None, 1),
        *((7, n) for n in range(20, 30)),
    ]
    links_df = make_links_df(
        spark,
        make_clique_links(range(5)) + make_clique_links(range(5, 9)) + edge_case_links,
    )
    with configured(spark, {SHARD_SIZE_SETTING: "4"}):
        friend_lists = FriendLists.of(links_df)
    overlap = friend_lists.friend_overlap().saved()
    expected = rows(content.rank_pairs(content.mutual_friends(overlap), k))
    assert (
        overlap.has_hubs
        and rows(content.top_mutual_pairs(friend_lists, k, overlap)) == expected
    )
