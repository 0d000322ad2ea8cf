"""Running aggregates per key, for skewed keys with more rows than one task can sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kith.operators.relational import aggregate_by

# Low-order bits spanned by each bucket level: about a minute in microseconds for timestamps, and
# enough levels to cover any 64-bit id.
TIME_BUCKET_BITS = (26,)
ID_BUCKET_BITS = (21, 21)

# Sentinel that precedes every timestamp and can be negated without overflowing 64 bits.
MIN_TIMESTAMP = -(2**62)


def with_preceding_aggregates(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_expr: str,
    totals: Sequence[str] = (),
    latest: Sequence[str] = (),
    slices: Sequence[int] = TIME_BUCKET_BITS,
) -> DataFrame:
    """Add ``<column>_before``, an aggregate over the key's rows with a smaller ``order_expr``.

    Columns in ``totals`` are summed, and columns in ``latest`` take the last non-null value.
    ``order_expr`` must be a bigint expression, unique per key; negate it to aggregate following rows.

    Partitioning a window by key alone would sort a hot key in one task. Instead, each window covers
    one bucket (``slices`` gives the bits per bucket level), and the carry-over from earlier buckets
    is joined from a table with one row per bucket.
    """
    if not slices:
        over_clause = (
            f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_expr}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return rows.selectExpr(
            "*",
            *(
                f"coalesce(sum({name}) {over_clause}, 0) AS {name}_before"
                for name in totals
            ),
            *(f"last({name}, true) {over_clause} AS {name}_before" for name in latest),
        )
    bucket_col = f"_slice_{len(slices)}"
    bucketed = rows.selectExpr(
        "*", f"shiftright({order_expr}, {slices[0]}) AS {bucket_col}"
    )
    bucket_aggs = aggregate_by(
        bucketed,
        [*key_cols, bucket_col],
        **{name: f"sum({name})" for name in totals},
        **{
            name: f"max_by({name}, if({name} IS NULL, NULL, {order_expr}))"
            for name in latest
        },
    )
    carry_over = with_preceding_aggregates(
        bucket_aggs, key_cols, bucket_col, totals, latest, slices[1:]
    ).selectExpr(
        *key_cols,
        bucket_col,
        *(f"{name}_before AS {name}_carried" for name in (*totals, *latest)),
    )
    within_bucket = with_preceding_aggregates(
        bucketed, [*key_cols, bucket_col], order_expr, totals, latest, slices=()
    )
    return within_bucket.join(carry_over, [*key_cols, bucket_col]).selectExpr(
        *rows.columns,
        *(f"{name}_before + {name}_carried AS {name}_before" for name in totals),
        *(
            f"coalesce({name}_before, {name}_carried) AS {name}_before"
            for name in latest
        ),
    )
