"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kith.llm.tables import SCHEMAS
from kith.sources.tables import get_table_path
from tests.support.networks import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE école\u00a0\u00a0 naïve\u2003 x\u0301 ΟΔΟΣ İ 你好，世界 🙂🙂",
    "it's  they'll 'RE 12345,6.7 a.b, c ,d.\n\n\n  tail  ",
    "\x00\x1c \x1f\x0b\x0c ~ ~~ <|endoftext|> \x85 end\u3000 ",
    "a" * 3000,
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words such that different seeds share no 5-grams."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def text_of(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def replace_random_words(words: list[str], count: int, seed: int) -> str:
    """Join ``words`` into a text, replacing ``count`` of them at random."""
    positions = set(random.Random(seed).sample(range(len(words)), count))
    return " ".join(
        f"x{seed}y{i}" if i in positions else word for i, word in enumerate(words)
    )


def documents(spark, records):
    return make_df(spark, "doc_id bigint, text string", list(records))


def add_conflicting_columns(df, *names: str):
    """Add dummy columns whose names collide with columns that an operator creates."""
    return df.withColumns({name: F.lit("clash") for name in names})


def shingle_set(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(get_table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def fetch_sorted_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{get_table_path(data_dir, name)}'"
        )
    return sorted(connection.sql(sql).fetchall())
