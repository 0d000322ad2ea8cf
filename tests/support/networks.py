"""Builders for small test networks. All people, addresses and corrupted lines are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kith.sources.tables import SCHEMAS, get_table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

BASE_TIMESTAMP = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


def at(seconds: float) -> dt.datetime:
    """Return the timestamp ``seconds`` after the start of 2025 (UTC)."""
    return BASE_TIMESTAMP + dt.timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def make_df(spark, schema: str, rows):
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(schema, schema), list(rows))
    )


def make_links_df(spark, links):
    return make_df(
        spark, "friend_links", [(user, friend, None) for user, friend in links]
    )


def write_table(path, table_name: str, rows) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], list(rows)), path)
    return str(path)


def write_data_dir(data_dir, **tables) -> str:
    """Write the given tables to ``data_dir``; unspecified tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            get_table_path(data_dir, table_name), table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(get_table_path(data_dir, table_name))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_bidirectional_links(pairs) -> list[tuple[int, int]]:
    """Return a link in each direction for every pair."""
    return [link for a, b in pairs for link in ((a, b), (b, a))]


def make_clique_links(users) -> list[tuple[int, int]]:
    return make_bidirectional_links(combinations(users, 2))


def make_chain_links(users) -> list[tuple[int, int]]:
    return make_bidirectional_links(pairwise(users))


def generate_random_links(
    rng: random.Random, users, count: int, returned: float
) -> list[tuple[int, int]]:
    pairs = [tuple(rng.sample(users, 2)) for _ in range(count)]
    return pairs + [(b, a) for a, b in pairs if rng.random() < returned]


def _generate_edge_case_links(rng: random.Random, users: list[int]) -> list[tuple]:
    links = generate_random_links(rng, users, 110, returned=0.8)
    for hub, fraction in ((42, 0.8), (7, 0.6), (0, 0.4)):
        followers = rng.sample(users, int(fraction * len(users)))
        links += [(follower, hub) for follower in followers] + [
            (hub, follower) for follower in followers if rng.random() < 0.85
        ]
    links += make_clique_links(range(10, 17)) + make_clique_links(
        [SMALLEST_ID, LARGEST_ID, -3, 0]
    )
    links += (
        make_chain_links([5, *range(100, 106)])
        + make_chain_links([200, 201])
        + make_chain_links([210, 211, 212])
    )
    links += [(300, 301), (301, 302), (302, 300), (302, 1), (2, 310), (320, 321)]
    links += [(3, 3), (330, 330), (4, None), (331, None), *[(9, 42)] * 40]
    links += rng.sample(links, 30)
    month_seconds = 31 * 86400
    timestamps = [
        None,
        *(at(-n * month_seconds) for n in range(1, 6)),
        at(-month_seconds - 0.000001),
    ]
    return [(user, friend, rng.choice(timestamps)) for user, friend in links]


def _generate_edge_case_profile(rng: random.Random) -> tuple:
    birth_dates = [
        (1990, 3, 1),
        (2000, 2, 29),
        (1985, 2, 28),
        (1970, 3, 7),
        (1900, 1, 1),
        (2028, 3, 2),
    ]
    return (
        rng.choice(["Ada", " ada ", "ADA", "Éva", "éVA", "Иван", "", None]),
        rng.choice(["Stone", "stone ", "STONE", "O'Hara: Jr, 🙂", None]),
        rng.choice(["1 Oak St", 'Unit: "6", rear', "", None, "Long Way " * 400]),
        rng.choice(["Austin", "Austin", "austin", "Ängel", "🙂", "￠", "", None, None]),
        rng.choice(["Texas", "Texas", "Ohio", "", None]),
        rng.choice([None, *(dt.date(*ymd) for ymd in birth_dates)]),
    )


def _simulate_feed_delivery(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Convert ``(seconds, ...)`` tuples to feed rows with out-of-order ids, late data and duplicates."""
    ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
    delays = [0, 1, 3600, 3600.000001, 400_000]
    feed = [
        (row_id, at(seconds), at(seconds + rng.choice(delays)), *payload)
        for row_id, (seconds, *payload) in zip(ids, rows)
    ]
    feed += rng.sample(feed, len(feed) // 10)
    return rng.sample(feed, len(feed))


def _generate_edge_case_events(
    rng: random.Random, users: list[int], links: list[tuple]
) -> list[tuple]:
    event_types = ["add"] * 6 + ["remove"] * 4 + ["ADD", "poke", None]
    user_pairs = [link[:2] for link in rng.sample(links, 70)]
    user_pairs += generate_random_links(rng, [*users, 400, 401], 50, returned=0.7)
    events = [
        (rng.randrange(12) * 21600, *rng.choice(user_pairs), rng.choice(event_types))
        for _ in range(350)
    ]
    for flapping_link in ((7, 42), (1, 0)):
        events += [
            (n * 7200, *flapping_link, rng.choice(["add", "remove"])) for n in range(30)
        ]
    events += [(0, 50, 51, "add"), (86400, 51, 50, "add")]
    events += [(0, 52, 53, "add"), (86400.000001, 53, 52, "add")]
    events += [(1000 + 300 * n, 500, 600 + n, "add") for n in range(20)]
    events += [(1000 + 300.000001 * n, 501, 600 + n, "add") for n in range(20)]
    events += [(5000 + n, 502, 600 + n % 19, "add") for n in range(30)]
    events += [(9000 + n + 500 * (n > 21), 503, 600 + n, "add") for n in range(44)]
    return _simulate_feed_delivery(
        rng, [*events, (9270, 503, 42, "add"), (5, 402, 403, "remove")]
    )


def _generate_edge_case_adjacency(rng: random.Random, links: list[tuple]) -> list[str]:
    adjacency: dict[int, list[str]] = {}
    for user, friend, _ in links:
        if rng.random() < 0.95:
            id_format = rng.choice(["{}", "{}", "{}", " {} ", "{:+05}"])
            adjacency.setdefault(user, []).append(
                "" if friend is None else id_format.format(friend)
            )
    lines = [f"{user}\t{','.join(friends)}" for user, friends in adjacency.items()]
    lines += rng.sample(lines, 5)
    lines += ["", "  ", "# resumed", "owner\tfriends", "x\t1", "1.0\t2", "١\t2", "-\t1"]
    lines += [
        "20",
        "21\t",
        "\t22\t1,2 \t",
        "23\t1\t2",
        "24\t\t1",
        "25 1 2",
        "26,1,2",
        " 27\t1",
    ]
    lines += [
        "28\t1,,x, 2,007,1e1,4.0, ,\x013,5\x0b",
        f"29\t{2**63},{-(2**63) - 1},1",
        "700\t701",
    ]
    return rng.sample(lines, len(lines))


def _generate_edge_case_user_lines(rng: random.Random, users: list[int]) -> list[str]:
    birth_dates = [
        "3/1/1990",
        "02/29/2000",
        "02/30/1990",
        "00/00/1990",
        "2/28/1985 noon",
        "99/99/1950",
    ]
    birth_dates += ["3/1/2030", "1/5/90", "1/5/19901", "1990-01-05", " 1/5/1990", ""]
    lines = []
    for user in rng.choices(users, k=2 * len(users)):
        text_fields = [value or "" for value in _generate_edge_case_profile(rng)[:5]]
        fields = [
            rng.choice(["{}", " {:04} "]).format(user),
            *text_fields,
            "1",
            "US",
            "a\tb",
        ]
        fields += [rng.choice(birth_dates), "extra"]
        lines.append(",".join(fields[: rng.choice([1, 5, 10, 10, 10, 10, 11])]))
    return [
        *lines,
        "",
        "id,name",
        ",Ada",
        f"{2**63},Bo",
        "42,Tab\there,,,Line\u2028break",
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all seven tables with hubs, chains, extreme ids, nulls, duplicates, ties and malformed text."""
    rng = random.Random(seed)
    users = [*range(-3, 56), 5_000_000_000]
    links = _generate_edge_case_links(rng, users)
    users_with_profiles = [*rng.sample(users, 52), 200, 900, LARGEST_ID]
    updates = [
        (rng.randrange(8) * 50, user, rng.random() < 0.25, *rng.choice(versions))
        for user in [*users[::3], 42, 901]
        for versions in [
            [_generate_edge_case_profile(rng), _generate_edge_case_profile(rng)]
        ]
        for _ in range(rng.randrange(1, 8))
    ]
    requesters = [*users, None, 105, 103, 200, 999]
    requests = [
        (
            rng.randrange(-1, 13) * 21600,
            rng.choice(requesters),
            rng.choice([*users, 42, 42, 100]),
        )
        for _ in range(250)
    ]
    requests += [(n * 3600, 1, 7) for n in range(60)] + [
        (0, 8, 8),
        (0, None, 8),
        (0, 200, 201),
    ]
    events = _generate_edge_case_events(rng, users, links)
    requests += [(0, *event[3:5]) for event in events[::8] if event[4] is not None]
    return {
        "adjacency_lines": [
            (3 * n, line)
            for n, line in enumerate(_generate_edge_case_adjacency(rng, links))
        ],
        "user_lines": list(enumerate(_generate_edge_case_user_lines(rng, users)))[::-1],
        "friend_links": links,
        "user_profiles": [
            (user, *_generate_edge_case_profile(rng)) for user in users_with_profiles
        ],
        "link_events": events,
        "profile_updates": _simulate_feed_delivery(rng, updates),
        "pair_requests": _simulate_feed_delivery(rng, requests),
    }
