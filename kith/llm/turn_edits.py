"""Find the minimum-cost edits that make a role sequence match ``(system? (user assistant)+)?``.

A four-state automaton accepts that pattern. Each row is a symbol (its role's initial and its fault)
with a 4 x 4 cost matrix in the min-plus algebra. A run of equal symbols uses a power of that
matrix, computed by cached repeated squaring. The product is associative, so the segments of a long
conversation can be reduced independently and then decoded independently.

Edits are encoded by their initials: Delete, Insert, Keep and Rerole. The state determines the role
of an inserted or reassigned turn, so an edit script identifies exactly one repair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the expected role and the state it transitions to.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_INSERTS_TO_END = (0, 2, 1, 0)

# A vector holds the cost-to-go from each state; a matrix holds the cost between each state pair.
Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]

_cached = lru_cache(maxsize=1 << 12)


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for retaining a truncated row. Keep costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Symbol(NamedTuple):
    """A row's role initial and its ``fault``: ``blank``, ``duplicate``, ``truncated`` or ``None``."""

    initial: str
    fault: str | None


Run = tuple[Symbol, int]


def run_length_encode(symbols: Iterable[Symbol]) -> list[Run]:
    """Return ``(symbol, length)`` for each run of equal symbols."""
    return [(symbol, sum(1 for _ in group)) for symbol, group in groupby(symbols)]


def total_edit_cost(
    costs: EditCosts, edit_script: str, symbols: Iterable[Symbol]
) -> int:
    """Return the total cost of applying ``edit_script`` to ``symbols``."""
    row_edits = zip(edit_script.replace("I", ""), symbols)
    n_truncated = sum(
        edit != "D" and symbol.fault == "truncated" for edit, symbol in row_edits
    )
    return math.sumprod(costs, (*map(edit_script.count, "RDI"), n_truncated))


def apply_transition(state: int, edit: str, role_initial: str) -> int:
    """Return the state after applying ``edit``, given the current row's role initial."""
    if edit == "D":
        return state
    return AFTER_SYSTEM if (edit, role_initial) == ("K", "s") else _NEXT_STATE[state]


@_cached
def _candidate_edits(
    costs: EditCosts, symbol: Symbol, state: int
) -> list[tuple[int, str, int]]:
    """List ``cost, edits, next_state`` for each way to consume a row. A third insert only cycles."""
    candidates = []
    for inserts in ("", "I", "II"):
        cost_by_edit = {"D": costs.delete}
        if symbol.fault not in ("blank", "duplicate"):
            keep_cost = costs.truncated if symbol.fault else 0
            cost_by_edit["R"] = keep_cost + costs.rerole
            if symbol.initial == EXPECTED_ROLE[state][0] or (symbol.initial, state) == (
                "s",
                START,
            ):
                cost_by_edit["K"] = keep_cost
        for edit, cost in cost_by_edit.items():
            next_state = apply_transition(state, edit, symbol.initial)
            candidates.append(
                (len(inserts) * costs.insert + cost, inserts + edit, next_state)
            )
        state = _NEXT_STATE[state]
    return candidates


def _min_plus_matvec(matrix: Matrix, after: Vector) -> Vector:
    return tuple(min(map(add, row, after)) for row in matrix)


@_cached
def _min_plus_matmul(first: Matrix, second: Matrix) -> Matrix:
    return tuple(zip(*(_min_plus_matvec(first, column) for column in zip(*second))))


@_cached
def _transition_power(costs: EditCosts, symbol: Symbol, bit: int) -> Matrix:
    """Return the transition matrix for ``2 ** bit`` consecutive rows of ``symbol``."""
    if bit:
        half = _transition_power(costs, symbol, bit - 1)
        return _min_plus_matmul(half, half)
    matrix = [[math.inf for _ in STATES] for _ in STATES]
    for state, row in enumerate(matrix):
        for cost, _, next_state in _candidate_edits(costs, symbol, state):
            row[next_state] = min(row[next_state], cost)
    return tuple(map(tuple, matrix))


def _split_runs_by_powers_of_two(runs: Iterable[Run]) -> list[tuple[Symbol, int]]:
    return [
        (symbol, b)
        for symbol, size in runs
        for b in range(size.bit_length())
        if size >> b & 1
    ]


def transition_matrix(costs: EditCosts, runs: Iterable[Run]) -> Matrix:
    """Return the minimum cost between each pair of states over a segment of one or more runs."""
    return reduce(
        _min_plus_matmul,
        (
            _transition_power(costs, *chunk)
            for chunk in _split_runs_by_powers_of_two(runs)
        ),
    )


def closing_inserts(state: int) -> str:
    """Return the inserts needed to complete a conversation that ends in ``state``."""
    return "I" * _INSERTS_TO_END[state]


def terminal_costs(costs: EditCosts) -> Vector:
    """Return the remaining cost from each state after the last row."""
    return tuple(inserts * costs.insert for inserts in _INSERTS_TO_END)


def costs_to_go(transitions: Sequence[Matrix], after: Vector) -> list[Vector]:
    """Return the cost-to-go before each consecutive segment, followed by the final ``after``."""
    vectors = [after]
    for matrix in reversed(transitions):
        vectors.append(_min_plus_matvec(matrix, vectors[-1]))
    return vectors[::-1]


def _normalize_costs(vector: Vector) -> Vector:
    """Subtract the minimum. Only relative costs matter, and their few distinct values cache well."""
    min_cost = min(vector)
    return tuple(cost - min_cost for cost in vector)


@_cached
def _decode_power_edits(
    costs: EditCosts, symbol: Symbol, bit: int, state: int, after: Vector
) -> tuple[str, int]:
    if not bit:
        candidates = _candidate_edits(costs, symbol, state)
        return min(
            (cost + after[next_state], edits, next_state)
            for cost, edits, next_state in candidates
        )[1:]
    midpoint_costs = _normalize_costs(
        _min_plus_matvec(_transition_power(costs, symbol, bit - 1), after)
    )
    first_half, state = _decode_power_edits(
        costs, symbol, bit - 1, state, midpoint_costs
    )
    second_half, state = _decode_power_edits(costs, symbol, bit - 1, state, after)
    return first_half + second_half, state


def decode_edits(
    costs: EditCosts, runs: Iterable[Run], state: int, after: Vector
) -> tuple[str, int]:
    """Return the edit script and end state for a segment that starts in ``state``.

    The script has minimum cost given the cost-to-go ``after``. Ties are broken by ASCII order.
    """
    chunks = _split_runs_by_powers_of_two(runs)
    suffix_costs = costs_to_go(
        [_transition_power(costs, *chunk) for chunk in chunks], after
    )[1:]
    edit_script = []
    for chunk, cost_to_go in zip(chunks, suffix_costs):
        edits, state = _decode_power_edits(
            costs, *chunk, state, _normalize_costs(cost_to_go)
        )
        edit_script.append(edits)
    return "".join(edit_script), state
