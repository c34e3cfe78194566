"""Test which columns are shuffled by profile joins. All ratings and profiles are synthetic."""

import pytest

from kinrate.models.features import Profiles
from kinrate.runtime.settings import HOT_KEY_ROWS, TASK_ROWS
from kinrate.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    create_dataframe,
    create_session,
    get_shuffle_schemas,
)

USERS = {f"u{n}": (n, 2, 3, 4, 4.5) for n in range(30)}
BUSINESSES = {f"b{n}": (n, 3.5) for n in range(20)}
RATINGS = [(f"u{n % 33}", f"b{n % 23}", float(n % 7)) for n in range(300)] + [
    ("u1", "b1", 5.0)
] * 200
RATINGS += [
    (None, "b1", 3.0),
    ("u1", None, 3.0),
    ("u1", "b1", None),
    ("U1", "b1", 3.0),
    ("u1", "b1 ", 3.0),
]


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame factory for a session with one hot user key, one hot business key and small blocks."""
    session = create_session(
        spark,
        {
            HOT_KEY_ROWS: "40",
            TASK_ROWS: "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    return lambda name, rows: create_dataframe(
        session, [(seq, *row) for seq, row in enumerate(rows)], SCHEMAS[name]
    )


@pytest.fixture(scope="module")
def profiles(table):
    users, businesses = (
        [(key, *features) for key, features in entities.items()]
        for entities in (USERS, BUSINESSES)
    )
    return Profiles.build(
        table("user_profiles", users), table("business_profiles", businesses)
    )


def test_large_training_join_shuffles_only_packed_rows(table, profiles):
    training_df = profiles.training_rows(table("ratings", RATINGS))
    assert all("parcel" in schema for schema in get_shuffle_schemas(training_df))
    expected = [
        (*USERS[user], *BUSINESSES[business], stars)
        for user, business, stars in RATINGS
        if user in USERS and business in BUSINESSES and stars in (1, 2, 3, 4, 5)
    ]
    assert_same_rows(training_df, expected)


def test_requests_are_shuffled_without_user_features(table, profiles):
    enriched_df = profiles.attach(
        table("rating_requests", [("u1", "b2", 4.0), ("u1", "new", 4.0)])
    )
    assert not any(
        {"seq", "fans"} <= schema.keys() for schema in get_shuffle_schemas(enriched_df)
    )
    assert_same_rows(
        enriched_df.select("seq", "fans", "business_review_count"),
        [(0, 3, 2), (1, None, None)],
    )
