"""Report line formats that serialize typed rows to text and parse that text back."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ids import join_ids
from kith.functions.people import format_label_list
from kith.sources.text import read_lines


@dataclass(frozen=True)
class LineFormat:
    """A line format of comma-separated ``key`` ids, a tab, and a ``value``.

    ``pattern`` is the regex that a valid value must match, and ``parts`` holds the SQL expressions
    that parse a value into columns.
    """

    key: tuple[str, ...]
    value: Callable[[], Column]
    pattern: str
    parts: tuple[str, ...]

    def render(self, rows: DataFrame) -> DataFrame:
        """Add the formatted ``line`` column to ``rows``."""
        return rows.withColumn(
            "line", F.concat_ws("\t", F.concat_ws(",", *self.key), self.value())
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a report directory into typed columns and ``line``. A malformed line fails the read."""
        key_pattern = ",".join([r"-?\d+"] * len(self.key))
        is_well_formed = rf"line RLIKE r'(?s)\A{key_pattern}\t{self.pattern}\z'"
        validated_line = f"if({is_well_formed}, line, raise_error('malformed report line: ' || line))"
        key_exprs = [
            f"bigint(split_part(key, ',', {n})) AS {name}"
            for n, name in enumerate(self.key, 1)
        ]
        return (
            read_lines(spark, path)
            .selectExpr("line", rf"substring_index({validated_line}, '\t', 1) AS key")
            .selectExpr("*", "substring(line, length(key) + 2) AS value")
            .selectExpr(*key_exprs, *self.parts, "line")
        )


# 0,1<TAB>2,10
MUTUAL_FRIENDS_FORMAT = LineFormat(
    ("user_a", "user_b"), lambda: join_ids("mutual"), r"[-\d,]+", ("value AS mutual",)
)

# 0,1<TAB>2<TAB>2,10
PAIR_COUNTS_FORMAT = LineFormat(
    ("user_a", "user_b"),
    lambda: F.concat_ws("\t", "mutual_count", join_ids("mutual")),
    r"\d+\t[-\d,]+",
    (
        r"bigint(substring_index(value, '\t', 1)) AS mutual_count",
        r"substring_index(value, '\t', -1) AS mutual",
    ),
)

# 0,1<TAB>[Cy: Canton,Hal: Hilo]
PROFILES_FORMAT = LineFormat(
    ("user_a", "user_b"),
    lambda: format_label_list("profiles"),
    r"\[.*\]",
    ("value AS profiles",),
)

# 0<TAB>40, or 0<TAB> for a friend of unknown age
FRIEND_AGES_FORMAT = LineFormat(
    ("user_id",),
    lambda: F.expr("coalesce(string(friend_age), '')"),
    r"(-?\d+)?",
    ("bigint(nullif(value, '')) AS friend_age",),
)

# 0<TAB>1 Oak St, Austin, Texas, 36
AVERAGE_AGE_FORMAT = LineFormat(
    ("user_id",),
    lambda: F.expr("coalesce(address, '') || ', ' || avg_friend_age"),
    r".*, -?\d+",
    (
        r"nullif(regexp_replace(value, r', -?\d+\z', ''), '') AS address",
        "bigint(substring_index(value, ' ', -1)) AS avg_friend_age",
    ),
)

# 0<TAB>1,2,10, or 0<TAB> for a user with no friends
ADJACENCY_FORMAT = LineFormat(
    ("user_id",),
    lambda: join_ids("friends"),
    r"[-\d,]*",
    (
        "if(value = '', 0L, length(value) - length(replace(value, ',')) + 1) AS friend_count",
    ),
)
