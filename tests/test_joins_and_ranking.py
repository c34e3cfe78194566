"""Test that skew-safe joins and rankings match their standard equivalents and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinrate.operators.joins import lookup_join, tiled_join, triangle_join
from kinrate.operators.ranking import (
    latest_per_key,
    number_rows,
    paginate,
    rank_in_groups,
    running_totals,
    top_per_group,
)
from tests.support import assert_same_rows, create_dataframe, create_session

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_with_null_keys(spark, how):
    df = create_dataframe(
        spark, [("a", 1), ("a", 2), ("", 3), ("b", 4), (None, 5)], "key string, n int"
    )
    lookup_df = create_dataframe(
        spark,
        [("a", "first"), (None, "null key"), ("c", "unused")],
        "key string, value string",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    session = create_session(spark, LARGE_TABLE_CONF)
    df = session.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 500) as key", "xxhash64(id) as v"
    )
    joined = lookup_join(df, df.groupBy("key").count(), "key", how)
    assert "skew=true" in get_final_plan(joined.groupBy("key").max())


def test_tiled_join_matches_inner_join_and_distributes_hot_key(cramped):
    left_keys = ["hot"] * 40 + ["tall"] * 20 + ["left only"] * 9 + ["cold", None]
    left = create_dataframe(cramped, enumerate(left_keys), "x int, k string")
    right = create_dataframe(
        cramped,
        enumerate(["hot"] * 25 + ["tall", "cold", "cold"] + [None] * 9),
        "y int, k string",
    )
    rows = (
        tiled_join(left, right, "k")
        .select("k", "x", "y", F.spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:3] for row in rows], left.join(right, "k").collect())
    assert (
        max(Counter(row[3] for row in rows if row.k == "hot").values()) < 0.6 * 40 * 25
    )


@pytest.mark.parametrize("walk_left", [True, False])
def test_triangle_join_intersects_adjacency_lists_from_either_side(cramped, walk_left):
    pairs = create_dataframe(cramped, [(2, 3), (2, 5), (7, 5), (9, 3)], "a int, b int")
    left = create_dataframe(
        cramped, [(a, n) for a in (2, 7) for n in range(a, 31, a)], "a int, n int"
    )
    right = create_dataframe(
        cramped, [(b, n) for b in (3, 5) for n in range(b, 31, b)], "b int, n int"
    )
    common = triangle_join(
        pairs, left, right, ("a", "b"), "n", F.lit(walk_left)
    ).select("a", "b", "n")
    assert_same_rows(
        common, [(2, b, n) for b in (3, 5) for n in range(2 * b, 31, 2 * b)]
    )


def test_row_numbers_are_consecutive_in_byte_order(cramped):
    ids = ["b10", "b2", "Z", "a", "", " ", "～", "\U0001f600"] + [
        f"id{n}" for n in range(50)
    ]
    numbered, n_rows = number_rows(
        create_dataframe(cramped, zip(ids), "id string"), ["id"], "number", start=1
    )
    assert n_rows == len(ids)
    assert_same_rows(
        numbered.select("number", "id"), enumerate(sorted(ids, key=str.encode), start=1)
    )


def test_ranks_continue_across_partitions(cramped):
    groups = {"a": range(3), "hot": range(200), "z": range(1)}
    df = create_dataframe(
        cramped,
        [(name, n) for name, values in groups.items() for n in values],
        "name string, n int",
    )
    expected = [
        (name, n, len(values) - n, len(values))
        for name, values in groups.items()
        for n in values
    ]
    assert_same_rows(rank_in_groups(df, "name", [F.desc("n")]), expected)


def test_running_totals_continue_across_partitions(cramped):
    df = create_dataframe(
        cramped,
        [("hot", n) for n in range(1, 101)] + [("cold", 7)],
        "name string, n bigint",
    )
    expected = [("hot", n, n * (n + 1) // 2, 5050) for n in range(1, 101)] + [
        ("cold", 7, 7, 7)
    ]
    assert_same_rows(running_totals(df, ["name"], ["n"], ["n"]), expected)


def test_paginate_fills_pages_in_order_without_empty_pages(cramped):
    df = create_dataframe(
        cramped,
        [("even", n) for n in range(6)] + [("odd", -n) for n in range(4)],
        "name string, n int",
    )
    assert_same_rows(
        paginate(df, "name", "n", F.col("n"), page_size=3),
        [
            ("even", 0, [0, 1, 2], 6),
            ("even", 1, [3, 4, 5], 6),
            ("odd", 0, [-3, -2, -1], 4),
            ("odd", 1, [0], 4),
        ],
    )


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 as parity", "id"),
        "parity",
        [F.desc("id")],
        2,
    )
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_dataframe(
        spark,
        [("a", 1, 5), ("a", 3, None), ("a", 2, 7)],
        "key string, seq int, value int",
    )
    assert_same_rows(latest_per_key(df, "key"), [("a", 3, None)])
