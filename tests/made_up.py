"""Generators for small test tables. All IDs, ratings and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinrate.sources.tables import SCHEMAS

NAN = float("nan")
EDGE_CASE_IDS = ["", " u1", "U1", "é", "～", "\U0001f600", "x" * 700]
USERS = [f"u{i}" for i in range(45)] + EDGE_CASE_IDS
BUSINESSES = [f"b{i}" for i in range(30)] + EDGE_CASE_IDS
VALID_STARS = [1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 4.5, 5.0, 5.0]
INVALID_STARS = [None, NAN, 0.0, -1.0, 6.0, float("inf")]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with key skew, identical and chained rater sets, duplicates, nulls and invalid values."""
    rng = random.Random(seed)

    def add_random_seq(rows: list[tuple]) -> list[tuple]:
        return [
            (seq, *row)
            for seq, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
        ]

    def generate_stats(n_counts: int) -> list:
        values = [rng.randrange(200) for _ in range(n_counts)] + [
            rng.choice(VALID_STARS)
        ]
        if rng.random() < 0.15:
            values[rng.randrange(len(values))] = None
        return values[:-1] + [NAN] if rng.random() < 0.05 else values

    users = [
        (user, *generate_stats(4))
        for user in USERS[3:] + USERS[10:20] + [None, "profile only"]
    ]
    businesses = [
        (business, *generate_stats(1))
        for business in BUSINESSES[2:] + BUSINESSES[5:12] + ["hot", None]
    ]
    user_fields = [
        "user_id",
        "useful",
        "compliment_hot",
        "fans",
        "review_count",
        "average_stars",
    ]
    business_fields = ["business_id", "review_count", "stars"]
    return {
        "ratings": add_random_seq(_generate_rating_history(rng)),
        "rating_requests": add_random_seq(
            _generate_dirty_ratings(rng, 260)
            + [("u1", "hot", stars) for stars in VALID_STARS]
        ),
        "user_profiles": add_random_seq(users),
        "business_profiles": add_random_seq(businesses),
        "rating_feed": _generate_feed_events(rng),
        "user_lines": add_random_seq(
            _generate_json_lines(
                user_fields,
                users[::3] + [(user, *generate_stats(4)) for user in USERS[:12]],
            )
        ),
        "business_lines": add_random_seq(
            _generate_json_lines(
                business_fields,
                businesses[::3]
                + [(business, *generate_stats(1)) for business in BUSINESSES[:9]],
            )
        ),
        "rating_lines": _generate_csv_lines(rng, _generate_rating_history(rng)),
        "request_lines": _generate_csv_lines(
            rng, [row[: rng.choice((2, 3))] for row in _generate_dirty_ratings(rng, 60)]
        ),
    }


def _generate_dirty_ratings(rng: random.Random, n_rows: int) -> list[tuple]:
    users = USERS + ["critic"] * 6 + ["newcomer", None]
    businesses = BUSINESSES + ["hot"] * 6 + ["opening", "twin1", None]
    return [
        (
            rng.choice(users),
            rng.choice(businesses),
            rng.choice(VALID_STARS * 5 + INVALID_STARS),
        )
        for _ in range(n_rows)
    ]


def _generate_rating_history(rng: random.Random) -> list[tuple]:
    pairs = [(rng.choice(USERS), rng.choice(BUSINESSES)) for _ in range(230)]
    pairs += [(rng.choice(USERS[:12]), rng.choice(BUSINESSES[:8])) for _ in range(90)]
    pairs += [(rng.choice(USERS), "hot") for _ in range(220)]
    pairs += [(user, "hot too") for user in USERS[:40]]
    pairs += [
        ("critic", business)
        for business in BUSINESSES + [f"lonely{i}" for i in range(9)]
    ]
    pairs += [(user, f"duo{i}") for i in range(25) for user in ("critic", f"guest{i}")]
    pairs += [(user, f"twin{i}") for i in range(4) for user in USERS[20:24]]
    pairs += [
        (f"walker{i + offset}", f"link{i}") for i in range(12) for offset in range(3)
    ]
    rows = [(*pair, rng.choice(VALID_STARS)) for pair in pairs]
    rows += [
        (rng.choice(USERS), rng.choice(BUSINESSES + ["unstarred"]), stars)
        for stars in INVALID_STARS * 3
    ]
    return rows + [
        ("u2", "unstarred", None),
        (None, "b1", 3.0),
        ("u1", None, 3.0),
        (None, None, None),
    ]


def _generate_feed_events(rng: random.Random) -> list[tuple]:
    diverging = [(f"stranger{i}", "twin0", 4.0) for i in range(6)]
    converging = [(user, "twin of twins", 2.0) for user in USERS[20:23]] + [
        ("guest1", "duo2", 1.0)
    ]
    events = []
    for event_id, row in enumerate(
        _generate_dirty_ratings(rng, 110)
        + [("u3", "b3", s) for s in VALID_STARS]
        + diverging
        + converging
    ):
        rated_at = datetime(2025, 3, 1) + timedelta(hours=12 * rng.randrange(5))
        delay = timedelta(
            hours=rng.choice([-3, 0, 1, 47, 48, 48, 700]),
            microseconds=rng.choice([0, 1]),
        )
        events.append(
            (event_id, *row, rated_at if rng.random() > 0.1 else None, rated_at + delay)
        )
    events += rng.sample(events, 25)
    rng.shuffle(events)
    return events


def _generate_json_lines(fields: list[str], profiles: list[tuple]) -> list[tuple]:
    records = (
        dict(zip(fields, ("n/a" if value is NAN else value for value in profile)))
        for profile in profiles
    )
    lines = [
        json.dumps({"nested": {"stars": 1, "fans": 0}, **profile})
        for profile in records
    ]
    return [(line,) for line in lines + ["", "not json", lines[0][:-1], "[]", "{}"]]


def _generate_csv_lines(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Generate lines for three CSV files, interleaved by ``seq``, with duplicate headers and malformed rows."""
    headers = {
        "z.csv": "user,business,stars",
        "a b/c=d.csv": "user_id, business_id",
        "m.csv": "u1,b1,5.0",
    }
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    lines += [
        "",
        "u1",
        '"u1","b1","4"',
        "u1;b1;4",
        "u1,b2, 03.0 ",
        'u2,b2,4,"open',
        *headers.values(),
    ] * 3
    rng.shuffle(lines)
    file_names = list(headers)
    file_lines = list(headers.items()) + [
        (file_names[index * 7 // len(lines) % 3], line)
        for index, line in enumerate(lines)
    ]
    return [
        (3 * index - 20, file_name, line)
        for index, (file_name, line) in enumerate(file_lines)
    ]
