"""Detect faults in chat transcripts and repair their structure at minimum edit cost.

Rows are range-partitioned, sorted and split into size-bounded segments, so a conversation of any
length is distributed across tasks. Nearly all conversations fit in one segment and are repaired
locally. Segments of the others are first joined with context from their neighbours: which rows
duplicate earlier ones, the cost of the rest of the conversation, and the entry state. Computing
that context aggregates only row hashes and a few numbers per segment.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kith.llm import turn_edits
from kith.llm.tasks import SLICE_BYTES, map_slices, prepare_executors
from kith.llm.turn_edits import EXPECTED_ROLE, START, STATES, EditCosts, Run, Symbol
from kith.operators.joins import skew_join
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save

FAULTS = ("blank", "duplicate", "truncated")

_ROLE_INITIALS = {b"s": "s", b"u": "u", b"a": "a"}
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_RECORD_BATCH_SIZE = 64

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_FINDINGS_SCHEMA = ", ".join(
    ["conv_id bigint", *(f"{name} bigint" for name in _COUNT_COLUMNS), "audit string"]
)
_ROWS_SCHEMA = "rows array<struct<turn bigint, role binary, text binary>>"
_TURNS_SCHEMA = "turns array<struct<turn bigint, role binary, text binary, edit string, was_turn bigint>>"
_SUMMARY_SCHEMA = (
    "conv_id bigint, start bigint, repeats array<int>, transition array<array<double>>, "
    "runs array<struct<initial string, fault string, length int>>, initial string, turn bigint"
)
_ENTRY_STATE_SCHEMA = "start bigint, state int, first_turn bigint, prior_initial string, prior_turn bigint"


def _map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, passing and returning rows as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for chunk in batched(func(records), _RECORD_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    prepare_executors(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def _segment_batch(batch: pa.RecordBatch) -> dict[str, object]:
    """Build one segment per conversation. Only the first and last can extend beyond the batch."""
    offsets = np.append(0, pc.run_end_encode(batch["conv_id"]).run_ends.to_numpy())
    starts = offsets[:-1]
    rows = batch.select(["turn", "role", "text"]).to_struct_array()
    return {
        "conv_id": batch["conv_id"].take(starts),
        "start": batch["place"].take(starts),
        "whole": (starts > 0) & (offsets[1:] < len(batch)),
        "rows": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows),
    }


def _split_into_segments(rows: DataFrame, stretch_bytes: int) -> DataFrame:
    """Return ``conv_id, start, whole, rows``. ``start`` is unique and increases within a conversation."""
    binary_exprs = [
        f"binary(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    ]
    typed_df = rows.selectExpr("bigint(conv_id)", "bigint(turn)", *binary_exprs)
    # Range partitioning samples the keys, so use a text prefix to keep the sample small.
    partitioned_df = typed_df.repartitionByRange(
        "conv_id", "turn", "role", F.substring("text", 1, 64)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*typed_df.columns)
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    schema = f"conv_id bigint, start bigint, whole boolean, {_ROWS_SCHEMA}"
    return map_slices(indexed_df, "text", _segment_batch, schema, stretch_bytes)


def _segment_to_symbols(segment: dict) -> list[Symbol]:
    symbols = []
    seen = set()
    duplicate_positions = set(segment.get("repeats") or ())
    for position, row in enumerate(segment["rows"]):
        dedup_key = (row["role"], row["text"])
        last_byte = row["text"].rstrip()[-1:]
        if not last_byte:
            fault = "blank"
        elif dedup_key in seen or position in duplicate_positions:
            fault = "duplicate"
        else:
            fault = None if last_byte in b".!?" else "truncated"
        seen.add(dedup_key)
        symbols.append(Symbol(_ROLE_INITIALS.get(row["role"][:1], "?"), fault))
    return symbols


def _find_cross_segment_duplicates(pieces: DataFrame) -> DataFrame:
    """Return ``start, repeats``: the positions of rows that also occur in an earlier segment."""
    hash_expr = "sha2(binary(concat_ws(':', conv_id, length(role), '')) || role || text, 256) AS said"
    exploded_df = pieces.selectExpr(
        "conv_id", "start", "posexplode(rows) AS (place, row)"
    )
    hashes_df = exploded_df.select("*", "row.*").selectExpr("start", "place", hash_expr)
    first_seen_df = aggregate_by(
        hashes_df, "said", first="min(start)", last="max(start)"
    ).where("first < last")
    duplicates_df = skew_join(hashes_df, first_seen_df, "said", "inner").where(
        "start > first"
    )
    return aggregate_by(duplicates_df, "start", repeats="collect_list(place)")


def _summarize_segments(stretches: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    """Replace each segment's rows with its runs, transition matrix, and last role and turn."""
    for segment in stretches:
        runs = turn_edits.run_length_encode(_segment_to_symbols(segment))
        yield segment | {
            "runs": [(*symbol, length) for symbol, length in runs],
            "transition": turn_edits.transition_matrix(costs, runs),
            "initial": runs[-1][0].initial,
            "turn": segment["rows"][-1]["turn"],
            "rows": None,
        }


def _compute_remaining_costs(
    conversations: Iterator[dict], costs: EditCosts
) -> Iterator[dict]:
    for chain in map(itemgetter("chain"), conversations):
        transitions = [segment["transition"] for segment in chain[1:]]
        remaining_costs = turn_edits.costs_to_go(
            transitions, turn_edits.terminal_costs(costs)
        )
        for (segment, next_segment), costs_after in zip(
            pairwise(chain), remaining_costs
        ):
            yield {
                "start": segment["start"],
                "next": next_segment["start"],
                "after": costs_after,
            }


def _compute_exit_states(outlines: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    for summary in outlines:
        runs: list[Run] = [
            (Symbol(r["initial"], r["fault"]), r["length"]) for r in summary["runs"]
        ]
        paths = [
            turn_edits.decode_edits(costs, runs, state, tuple(summary["after"]))
            for state in STATES
        ]
        yield summary | {
            "exits": [(state, len(audit) - audit.count("D")) for audit, state in paths]
        }


def _propagate_entry_states(conversations: Iterator[dict]) -> Iterator[dict]:
    for chain in map(itemgetter("chain"), conversations):
        state, turn_offset = START, 0
        for segment in chain:
            state, num_turns = segment["exits"][state].values()
            turn_offset += num_turns
            prior = {"prior_initial": segment["initial"], "prior_turn": segment["turn"]}
            yield {
                "start": segment["next"],
                "state": state,
                "first_turn": turn_offset,
                **prior,
            }


def _collect_segment_chains(stretches: DataFrame, *columns: str) -> DataFrame:
    """Collect ``columns`` from each conversation's segments into an array ordered by ``start``."""
    chain_expr = f"sort_array(collect_list(struct(start, {', '.join(columns)})))"
    return aggregate_by(stretches, "conv_id", chain=chain_expr)


def _add_segment_context(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    """Join each segment with its cross-segment duplicates, remaining costs and entry state."""
    flagged_df = pieces.join(_find_cross_segment_duplicates(pieces), "start", "left")
    summaries_df = save(
        _map_records(
            flagged_df, partial(_summarize_segments, costs=costs), _SUMMARY_SCHEMA
        )
    )
    remaining_costs_df = _map_records(
        _collect_segment_chains(summaries_df, "transition"),
        partial(_compute_remaining_costs, costs=costs),
        "start bigint, next bigint, after array<double>",
    )
    summaries_df = save(
        summaries_df.drop("transition").join(remaining_costs_df, "start", "left"),
        replacing=summaries_df,
    )
    exits_df = _map_records(
        summaries_df.where("next IS NOT NULL"),
        partial(_compute_exit_states, costs=costs),
        "conv_id bigint, start bigint, next bigint, initial string, turn bigint, "
        "exits array<struct<state int, turns bigint>>",
    )
    entries_df = _map_records(
        _collect_segment_chains(exits_df, "next", "initial", "turn", "exits"),
        _propagate_entry_states,
        _ENTRY_STATE_SCHEMA,
    )
    context_df = summaries_df.select("start", "repeats", "after").join(
        entries_df, "start", "left"
    )
    return pieces.join(context_df, "start")


def _apply_turn_edits(
    audit: str, rows: list[dict], state: int, first_turn: int
) -> list[tuple]:
    turns, row_iter = [], iter(rows)
    for edit in audit:
        row = (
            {"turn": None, "role": b"", "text": b""} if edit == "I" else next(row_iter)
        )
        if edit != "D":
            role = row["role"] if edit == "K" else EXPECTED_ROLE[state].encode()
            turns.append(
                (first_turn + len(turns), role, row["text"], edit, row["turn"])
            )
            state = turn_edits.apply_transition(state, edit, _ROLE_INITIALS[role[:1]])
    return turns


def _repair_segments(stretches: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    """Yield each segment's findings and repaired turns. Without context, treat it as a full conversation."""
    for segment in stretches:
        symbols, rows = _segment_to_symbols(segment), segment["rows"]
        entry_state = segment.get("state") or START
        costs_after = segment.get("after")
        remaining_costs = tuple(costs_after or turn_edits.terminal_costs(costs))
        audit, exit_state = turn_edits.decode_edits(
            costs, turn_edits.run_length_encode(symbols), entry_state, remaining_costs
        )
        audit += "" if costs_after else turn_edits.closing_inserts(exit_state)
        turn_numbers = [segment.get("prior_turn"), *(row["turn"] for row in rows)]
        initials = filter(
            None, [segment.get("prior_initial"), *(s.initial for s in symbols)]
        )
        fault_counts = Counter(symbol.fault for symbol in symbols)
        yield {
            **{name: segment[name] for name in ("conv_id", "start")},
            **{fault: fault_counts[fault] for fault in FAULTS},
            "gaps": sum(
                max(b - a - 1, 0) for a, b in pairwise(turn_numbers) if a is not None
            ),
            "illegal": sum(
                pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
            ),
            "cost": turn_edits.total_edit_cost(costs, audit, symbols),
            "audit": audit,
            "turns": _apply_turn_edits(
                audit, rows, entry_state, segment.get("first_turn") or 0
            ),
        }


def _merge_segments(pieces: Iterator[dict]) -> Iterator[dict]:
    """Yield one row per conversation. SHA-256 digests cannot be merged, so the text is hashed in order."""
    for conv_id, segments in groupby(pieces, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        string_fields = {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield {"conv_id": conv_id, **totals, **string_fields}


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments: ``whole`` holds complete conversations, ``pieces`` the segments of the rest."""

    whole: DataFrame
    pieces: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows as ``conv_id, turn, role, text, edit, was_turn``, numbered from 0.

        ``edit`` is K, R or I, and ``was_turn`` is the row's original turn number, if it had one.
        """
        turns_df = union_by_name(self.whole, self.pieces).selectExpr(
            "conv_id", "inline(turns)"
        )
        return turns_df.withColumns(
            {name: F.col(name).cast("string") for name in ("role", "text")}
        )

    def report(self) -> DataFrame:
        """Return ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.

        ``gaps`` counts the turn numbers missing between the lowest and the highest, and ``illegal``
        counts invalid role transitions between adjacent rows. ``audit`` has one letter per edit.
        ``repaired_sha256`` is the hash of the repaired ``role:text`` lines, joined by newlines.
        """
        lines_expr = "transform(turns, t -> string(t.role) || ':' || string(t.text))"
        transcript = F.expr(f"binary(array_join({lines_expr}, '\\n'))").alias(
            "transcript"
        )
        report_columns = ["conv_id", *_COUNT_COLUMNS, "audit"]
        segments_df = self.pieces.select(
            *report_columns, "start", transcript
        ).repartition("conv_id")
        merged_df = _map_records(
            segments_df.sortWithinPartitions("conv_id", "start"),
            _merge_segments,
            f"{_FINDINGS_SCHEMA}, repaired_sha256 string",
        )
        digest = F.sha2(transcript, 256).alias("repaired_sha256")
        return union_by_name(self.whole.select(*report_columns, digest), merged_df)


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), stretch_bytes: int = SLICE_BYTES
) -> RepairResult:
    """Edit ``rows`` (``conv_id, turn, role, text``) so each conversation is empty or consists of
    user-assistant pairs after one optional system turn. Roles are matched by their first letter.

    Each row is assigned the first fault that applies: blank, duplicate (same role and text as an
    earlier row), or truncated (not ending in ``.``, ``!`` or ``?``). Blank and duplicate rows are
    always removed. Ties between equal-cost repairs go to the first audit string in ASCII order.
    ``stretch_bytes`` sets the segment size and does not affect the result; a longer text gets its
    own segment.

    A null role or text is treated as empty, null turns sort first, and null ids form one
    conversation. Rows with the same turn are ordered by role and then text, and a repeated row
    counts as a duplicate. Other columns are ignored, and empty input produces no rows.
    """
    if min(costs) < 1:
        raise ValueError("every cost must be 1 or more")
    segments_df = save(_split_into_segments(rows, stretch_bytes))
    segment_dfs = segments_df.where("whole"), _add_segment_context(
        segments_df.where("NOT whole"), costs
    )
    schema = f"{_FINDINGS_SCHEMA}, start bigint, {_TURNS_SCHEMA}"
    return RepairResult(
        *(
            _map_records(df, partial(_repair_segments, costs=costs), schema)
            for df in segment_dfs
        )
    )
