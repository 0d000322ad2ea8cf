"""Command-line interface: ``python -m kith COMMAND ...``, or the same arguments to spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kith.catalog import QUERIES
from kith.plans.communities.shards import shard_users
from kith.plans.links.release import release_network
from kith.plans.reports import jobs as reports
from kith.plans.upkeep import jobs as upkeep
from kith.session import build_session
from kith.sources import files
from kith.sources.scratch import scratch_space
from kith.streaming.follow import STREAM_JOBS, follow


def run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    output: str,
    as_of: dt.date | None = None,
) -> None:
    """Run a named query on a data directory and write the result as Parquet.

    Model queries also write holdout metrics to the output path with a ``-quality`` suffix.
    """
    query_fn = QUERIES[query]
    options = {"as_of": as_of, "report": f"{output.rstrip('/')}-quality"}
    query_params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value for name, value in options.items() if value and name in query_params
    }
    files.require_absent(spark, output)
    with scratch_space(spark):
        query_fn(spark, data_dir, **kwargs).write.parquet(output)


COMMANDS: dict[str, Callable[..., object]] = {
    "mutual-friends": reports.write_mutual_friends,
    "top-mutual-pairs": reports.write_top_mutual_pairs,
    "mutual-friend-profiles": reports.write_mutual_friend_profiles,
    "lowest-avg-friend-age": reports.write_lowest_avg_friend_age,
    "all-reports": reports.write_all_reports,
    "save-pair-counts": reports.write_pair_counts,
    "rank-pair-counts": reports.rank_pair_counts,
    "save-friend-ages": reports.write_friend_ages,
    "rank-friend-ages": reports.rank_friend_ages,
    "sync-export": upkeep.sync_export,
    "merge-events": upkeep.merge_events,
    "merge-updates": upkeep.merge_updates,
    "purge-profiles": upkeep.purge_profiles,
    "refresh-counts": upkeep.refresh_counts,
    "release": release_network,
    "shard-users": shard_users,
    "follow": follow,
    "query": run_query,
}

# CLI arguments are derived from each command's signature. Parameters not listed here are paths.
_ARGUMENTS = {
    "query": (
        "query",
        {"choices": QUERIES, "metavar": "query", "help": "see the list command"},
    ),
    "job": ("job", {"choices": STREAM_JOBS}),
    "k": ("-k", {"type": int, "help": "how many rows the ranking keeps"}),
    "shards": ("--shards", {"type": int, "help": "how many shards to write"}),
    "as_of": (
        "--as-of",
        {"type": dt.date.fromisoformat, "help": "the day for ages, YYYY-MM-DD"},
    ),
    "every": (
        "--every",
        {"help": "keep running, with a batch at this interval: '1 minute'"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "the largest batch, in files"},
    ),
}


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kith", description="Friendship-graph analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(function).parameters)[1:]:
            flag, options = _ARGUMENTS.get(parameter, (parameter, {}))
            subparser.add_argument(flag, **options)
            if parameter == "as_of":
                subparser.set_defaults(as_of=dt.date.today())
        if typing.get_type_hints(function)["return"] is DataFrame:
            subparser.add_argument(
                "--publish", help="write the returned table to this new folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Ages are computed as of the current date unless ``--as-of`` is given."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kith").setLevel(logging.INFO)
    spark = build_session(f"kith {command}")
    publish_path = args.pop("publish", None)
    if publish_path:
        files.require_absent(spark, publish_path)
    result = COMMANDS[command](spark, **args)
    if publish_path:
        result.write.parquet(publish_path)
