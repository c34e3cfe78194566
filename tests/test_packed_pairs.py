"""Test that co-ratings and neighbor votes are aggregated in the task that unpacks them. All ratings are synthetic."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from kinrate.operators import correlation
from kinrate.operators.matrix import build_rating_matrix
from kinrate.runtime.settings import HOT_KEY_ROWS
from kinrate.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_executed_plan,
    create_session,
    group_members_by_owner,
)

RATINGS = [
    (f"u{u}", f"b{b}", 1 + u * b % 5)
    for u in range(8)
    for b in range(7)
    if (u + b * b) % 3
]


def create_ratings_df(spark):
    return create_dataframe(
        spark,
        [(seq, *rating) for seq, rating in enumerate(RATINGS)],
        SCHEMAS["ratings"],
    )


def compute_overlaps(matrix, min_common):
    sets = group_members_by_owner(matrix.cells.select("owner", "member").collect())
    return [
        (a, b, n)
        for a, b in combinations(sorted(sets), 2)
        if (n := len(sets[a] & sets[b])) >= min_common
    ]


def is_hash_partitioned_by(df, first_key, second_key):
    return bool(
        re.search(
            rf"hashpartitioning\({first_key}#\w+, {second_key}#", get_executed_plan(df)
        )
    )


@pytest.mark.parametrize("hot_key_rows", [2, 100])
def test_user_pairs_are_shuffled_only_with_hot_user_keys(spark, hot_key_rows):
    matrix = build_rating_matrix(
        create_ratings_df(create_session(spark, {HOT_KEY_ROWS: str(hot_key_rows)})),
        "user_id",
    )
    pair_sums = correlation.overlapping_pair_sums(matrix, 3, matrix.cells)
    assert (
        is_hash_partitioned_by(pair_sums, "owner_1", "owner_2") == matrix.owners.has_hot
    )
    assert_same_rows(
        pair_sums.select("owner_1", "owner_2", "n_common"), compute_overlaps(matrix, 3)
    )


def test_light_pair_sums_do_not_shuffle_pairs(spark):
    matrix = build_rating_matrix(
        create_ratings_df(create_session(spark, {HOT_KEY_ROWS: "2"}))
    )
    pair_sums = correlation.light_pair_sums(matrix, F.expr("owner_1 < owner_2"))
    assert not is_hash_partitioned_by(pair_sums, "owner_1", "owner_2")
    assert_same_rows(
        correlation.aggregate_terms(pair_sums).select("owner_1", "owner_2", "n_common"),
        compute_overlaps(matrix, 1),
    )
