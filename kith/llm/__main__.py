"""``python -m kith.llm QUERY DATA_DIR OUTPUT``: run a corpus query and write it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from kith.llm import queries
from kith.session import build_session
from kith.sources.files import require_absent
from kith.sources.scratch import scratch_space

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.duplicate_groups,
        queries.benchmark_leaks,
        queries.license_matches,
        queries.embedding_neighbours,
        queries.bpe_round_trips,
        queries.token_shard_digests,
        queries.conversation_repairs,
        queries.repaired_turns,
        queries.importance_sample,
        queries.language_model_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="kith.llm", description="Training-data operators."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(f"kith {args.query}")
    require_absent(spark, args.output)
    with scratch_space(spark):
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
