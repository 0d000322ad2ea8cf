"""Jobs that build reports from text input files. No job overwrites a completed output."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kith.operators.lists import FriendLists, FriendOverlap
from kith.operators.people import with_friend_age, get_user_ages
from kith.plans.reports import content
from kith.sources import files, layouts
from kith.sources.adjacency import read_adjacency, read_adjacency_lenient
from kith.sources.scratch import computed_once, save, scratch_space
from kith.sources.text import read_lines, write_lines, write_ranking, write_sorted_lines
from kith.sources.users import parse_users, read_users

log = logging.getLogger(__name__)

REPORTS = (
    "mutual_friends",
    "top_mutual_pairs",
    "mutual_friend_profiles",
    "lowest_avg_friend_age",
)


@dataclass
class _ReportRun:
    """The inputs of a single run, with one writer method per report.

    If ``shares_work`` is set, mutual friends are materialized once and reused across reports.
    """

    spark: SparkSession
    adjacency_path: str | None = None
    users_path: str | None = None
    as_of: dt.date | None = None
    shares_work: bool = False

    @cached_property
    def lists(self) -> FriendLists:
        # The links are scanned twice: to detect hubs and to build the adjacency lists.
        with computed_once(read_adjacency(self.spark, self.adjacency_path)) as links:
            return FriendLists.of(links)

    @cached_property
    def overlap(self) -> FriendOverlap:
        overlap = self.lists.friend_overlap()
        return overlap.saved() if self.shares_work else overlap

    @cached_property
    def profiles(self) -> DataFrame:
        users = read_users(self.spark, self.users_path)
        profiles = users.selectExpr(
            "user_id", "first_name", "street", "city", "state", "dob"
        )
        return save(profiles)

    @contextmanager
    def ages_by_link(self) -> Iterator[DataFrame]:
        # The links are scanned twice: to detect skewed join keys and to join the ages.
        with computed_once(
            read_adjacency_lenient(self.spark, self.adjacency_path)
        ) as links:
            yield with_friend_age(links, get_user_ages(self.profiles, self.as_of))

    def mutual_friends(self, output: str) -> None:
        write_sorted_lines(
            layouts.MUTUAL_FRIENDS_FORMAT.render(content.mutual_friends(self.overlap)),
            output,
        )

    def top_mutual_pairs(self, output: str, k: int = content.TOP_PAIRS) -> None:
        ranked = content.top_mutual_pairs(
            self.lists, k, self.overlap if self.shares_work else None
        )
        write_ranking(layouts.PAIR_COUNTS_FORMAT.render(ranked), output)

    def mutual_friend_profiles(self, output: str) -> None:
        rows = content.mutual_friend_profiles(self.lists, self.overlap, self.profiles)
        write_lines(layouts.PROFILES_FORMAT.render(rows), output)

    def lowest_avg_friend_age(
        self, output: str, k: int = content.YOUNGEST_CIRCLES
    ) -> None:
        with self.ages_by_link() as ages:
            ranked = content.lowest_avg_friend_age(ages, self.profiles, k)
        write_ranking(layouts.AVERAGE_AGE_FORMAT.render(ranked), output)

    def rejected_users(self, output: str) -> None:
        users = parse_users(read_lines(self.spark, self.users_path))
        rejected_lines = users.filter("reject_reason IS NOT NULL").selectExpr(
            r"concat_ws('\t', reject_reason, line) AS line"
        )
        observation = Observation()
        write_lines(
            rejected_lines.observe(observation, F.count("*").alias("lines")), output
        )
        log.info("%d user lines have a bad id or birth date", observation.get["lines"])


def get_rejects_dir(output: str) -> str:
    """Return the directory for the rejected user records of the report at ``output``."""
    return f"{str(output).rstrip('/')}_rejected_users"


def write_mutual_friends(spark: SparkSession, adjacency: str, output: str) -> None:
    """Write each friendship's mutual friends, sorted bytewise by the formatted pair."""
    files.require_absent(spark, output)
    with scratch_space(spark):
        _ReportRun(spark, adjacency).mutual_friends(output)


def write_top_mutual_pairs(
    spark: SparkSession, adjacency: str, output: str, k: int = content.TOP_PAIRS
) -> None:
    """Write the ``k`` friendships with the most mutual friends to a single file."""
    files.require_absent(spark, output)
    with scratch_space(spark):
        _ReportRun(spark, adjacency).top_mutual_pairs(output, k)


def write_mutual_friend_profiles(
    spark: SparkSession, adjacency: str, users: str, output: str
) -> None:
    """Write each pair's mutual friends by name and city, sorted bytewise by the formatted pair."""
    files.require_absent(spark, output)
    with scratch_space(spark):
        _ReportRun(spark, adjacency, users).mutual_friend_profiles(output)


def write_lowest_avg_friend_age(
    spark: SparkSession,
    adjacency: str,
    users: str,
    output: str,
    as_of: dt.date,
    k: int = content.YOUNGEST_CIRCLES,
) -> None:
    """Write the ``k`` users with the lowest average friend age to a single file.

    User records with an invalid id or birth date do not fail the job; they are written to
    ``get_rejects_dir(output)``.
    """
    files.require_absent(spark, output, get_rejects_dir(output))
    with scratch_space(spark):
        run = _ReportRun(spark, adjacency, users, as_of)
        run.lowest_avg_friend_age(output, k)
        run.rejected_users(get_rejects_dir(output))


def write_pair_counts(spark: SparkSession, adjacency: str, output: str) -> None:
    """Write each friendship's mutual friends and their count as a restart point for ranking."""
    files.require_absent(spark, output)
    with scratch_space(spark):
        counts = content.mutual_friends(_ReportRun(spark, adjacency).overlap)
        write_lines(layouts.PAIR_COUNTS_FORMAT.render(counts), output)


def write_friend_ages(
    spark: SparkSession, adjacency: str, users: str, output: str, as_of: dt.date
) -> None:
    """Write one friend age per link as a restart point for averaging."""
    files.require_absent(spark, output)
    with scratch_space(spark), _ReportRun(
        spark, adjacency, users, as_of
    ).ages_by_link() as ages:
        write_lines(layouts.FRIEND_AGES_FORMAT.render(ages), output)


def rank_pair_counts(
    spark: SparkSession, pair_counts: str, output: str, k: int = content.TOP_PAIRS
) -> None:
    """Write the top-pairs report using only the saved pair counts."""
    files.require_absent(spark, output)
    write_ranking(
        content.rank_pairs(layouts.PAIR_COUNTS_FORMAT.read(spark, pair_counts), k),
        output,
    )


def rank_friend_ages(
    spark: SparkSession,
    ages: str,
    users: str,
    output: str,
    k: int = content.YOUNGEST_CIRCLES,
) -> None:
    """Write the lowest average friend age report from saved friend ages and the user file."""
    files.require_absent(spark, output)
    with scratch_space(spark):
        friend_ages = layouts.FRIEND_AGES_FORMAT.read(spark, ages)
        ranked = content.lowest_avg_friend_age(friend_ages, read_users(spark, users), k)
        write_ranking(layouts.AVERAGE_AGE_FORMAT.render(ranked), output)


def _publish_report(
    spark: SparkSession, output: str, name: str, write_report: Callable[[str], None]
) -> None:
    """Write ``output/name``, first renaming any partial output left by an interrupted run."""
    report_dir = files.join_path(output, name)
    if files.exists(spark, report_dir):
        files.rename(
            spark,
            report_dir,
            files.join_path(output, f"_unfinished-{name}-{uuid.uuid4().hex}"),
        )
    write_report(report_dir)


def write_all_reports(
    spark: SparkSession, adjacency: str, users: str, output: str, as_of: dt.date
) -> list[str]:
    """Write each report that is not yet complete to its own subdirectory of ``output``.

    Unlike the single-report jobs, this can be rerun on the same directory to resume an interrupted
    run. The first failed report aborts the run. Returns the names of the subdirectories written.
    """
    names = (*REPORTS, "rejected_users")
    missing = [
        name
        for name in names
        if not files.is_complete(spark, files.join_path(output, name))
    ]
    with scratch_space(spark):
        run = _ReportRun(spark, adjacency, users, as_of, shares_work=True)
        for name in missing:
            _publish_report(spark, output, name, getattr(run, name))
    return missing
