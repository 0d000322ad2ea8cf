"""Test that repairs match an exhaustive search for any chunk size. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kith.llm import turn_edits
from kith.llm.conversations import FAULTS, repair_conversations
from kith.llm.queries import conversation_repairs
from kith.llm.tables import SCHEMAS
from kith.llm.turn_edits import START, EditCosts, Symbol
from tests.llm.corpus import read_columns, add_conflicting_columns
from tests.support.compare import rows
from tests.support.networks import make_df

SYMBOLS = st.builds(
    Symbol, st.sampled_from("sua?"), st.sampled_from([None, None, *FAULTS])
)
RUNS = st.lists(st.tuples(SYMBOLS, st.integers(1, 9)), min_size=1, max_size=6)
COSTS = st.builds(EditCosts, *[st.integers(1, 7)] * 4) | st.just(EditCosts())


def search(
    symbols: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, str]:
    """Return ``(cost, audit, role initials)`` of the optimal repair, using uniform-cost search.

    Ties on cost are broken by the lexicographic order of the audit string.
    """
    heap, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, pos, roles = heapq.heappop(heap)
        if pos == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if (pos, roles[-1:]) in visited or not re.fullmatch("s?(ua)*u?", roles):
            continue
        visited.add((pos, roles[-1:]))
        moves = [(costs.insert, "I", role) for role in "ua"]
        for initial, fault in symbols[pos : pos + 1]:
            moves.append((costs.delete, "D", ""))
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                moves += [
                    (penalty, "K", initial),
                    *((penalty + costs.rerole, "R", r) for r in "ua"),
                ]
        for edit_cost, edit, role in moves:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, pos + (edit != "I"), roles + role),
            )


def run_repair(input_rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return the expected report and turns for one conversation's ``(turn, role, text)`` rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in input_rows]
    ordered = sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    faults = []
    for index, (_, role, text) in enumerate(ordered):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        is_duplicate = any(row[1:] == (role, text) for row in ordered[:index])
        checks = not stripped, is_duplicate, not stripped.endswith((".", "!", "?"))
        faults.append(
            next((fault for fault, detected in zip(FAULTS, checks) if detected), None)
        )
    initials = [role[:1] or "?" for _, role, _ in ordered]
    cost, audit, repaired_roles = search(list(zip(initials, faults)))
    turns, remaining = [], iter(ordered)
    for edit in audit:
        source_turn, role, text = (None, "", "") if edit == "I" else next(remaining)
        if edit != "D":
            role = (
                role
                if edit == "K"
                else {"u": "user", "a": "assistant"}[repaired_roles[len(turns)]]
            )
            turns.append((len(turns), role, text, edit, source_turn))
    turn_numbers = {turn for turn, *_ in ordered if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    digest = hashlib.sha256(
        "\n".join(f"{t[1]}:{t[2]}" for t in turns).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, FAULTS),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), turns


def compute_expected_repairs(
    input_rows: list[tuple],
) -> tuple[list[tuple], list[tuple]]:
    ids = sorted(
        {row[0] for row in input_rows},
        key=lambda conv_id: (conv_id is not None, conv_id),
    )
    repairs = {
        n: run_repair([row[1:] for row in input_rows if row[0] == n]) for n in ids
    }
    return [(n, *repairs[n][0]) for n in ids], [
        (n, *turn) for n in ids for turn in repairs[n][1]
    ]


def generate_malformed_rows(conv_id: int | None, size: int) -> list[tuple]:
    rng = random.Random(f"{conv_id}")
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "admin", "User", "über", "", None]
    )
    texts = [None, "", " \t\x0b", "Cut off", "Yes.\r\n", "É ", "Why?"]
    texts += [f"Line {n}!" for n in range(2 * size)]
    turns = [None, *range(-2, 2 * size)]
    return [(conv_id, *map(rng.choice, (turns, roles, texts))) for _ in range(size)]


@given(RUNS, COSTS)
@settings(deadline=None, max_examples=400)
def test_matrix_power_decoding_matches_exhaustive_search(runs, costs):
    symbols = [symbol for symbol, length in runs for _ in range(length)]
    terminal_costs = turn_edits.terminal_costs(costs)
    audit, state = turn_edits.decode_edits(
        costs, turn_edits.run_length_encode(symbols), START, terminal_costs
    )
    audit += turn_edits.closing_inserts(state)
    cost = turn_edits.costs_to_go(
        [turn_edits.transition_matrix(costs, runs)], terminal_costs
    )[0][START]
    assert (cost, audit) == search(symbols, costs)[:2]
    assert turn_edits.total_edit_cost(costs, audit, symbols) == cost


def test_transition_matrix_handles_long_run_in_logarithmic_time():
    matrix = turn_edits.transition_matrix(EditCosts(), [(Symbol("u", None), 10**15)])
    assert matrix[START][turn_edits.AFTER_ASSISTANT] == 10**15 // 2


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Yo."),
    ]
    turns += [(5, "user", "And"), (6, "assistant", " ")]
    repair = repair_conversations(
        make_df(spark, SCHEMAS["conversations"], [(7, *t) for t in turns])
    )
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Yo.").hexdigest()
    assert rows(repair.report()) == [(7, 2, 1, 1, 1, 3, 7, "KKDRDD", digest)]


def test_sample_conversations_match_reference(spark, medium_dir):
    input_rows = read_columns(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert (
        rows(conversation_repairs(spark, medium_dir))
        == compute_expected_repairs(input_rows)[0]
    )


@pytest.mark.parametrize("stretch_bytes", [1, 150, 1 << 19])
def test_handles_malformed_rows_and_skew_for_any_chunk_size(spark, stretch_bytes):
    input_rows = [
        row
        for n in (None, *range(1, 80))
        for row in generate_malformed_rows(n, 1 + (n or 6) % 9)
    ]
    input_rows += [
        *generate_malformed_rows(0, 400),
        *input_rows[:30],
        (90, 0, "user", "long " * 300_000 + "."),
    ]
    input_rows += [
        (91, turn, "user", f"{'same start ' * 9}{n}.")
        for turn in (None, 3)
        for n in (2, 1)
    ]
    df = add_conflicting_columns(
        make_df(spark, SCHEMAS["conversations"], input_rows), "start", "place", "audit"
    )
    repair = repair_conversations(df, stretch_bytes=stretch_bytes)
    assert (rows(repair.report()), rows(repair.turns())) == compute_expected_repairs(
        input_rows
    )
    assert repair.pieces.filter("conv_id = 0").count() >= 400 // stretch_bytes


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    empty_df = make_df(spark, SCHEMAS["conversations"], [])
    repair = repair_conversations(empty_df)
    assert rows(repair.report()) == rows(repair.turns()) == []
    with pytest.raises(ValueError):
        repair_conversations(empty_df, EditCosts(insert=0))
