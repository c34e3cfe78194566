"""Data quality checks to run on the inputs before training."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, has_valid_stars, is_finite, is_valid_rating
from kinrate.operators.joins import flag_presence

COVERAGE_FLAGS = ("user_known", "business_known", "already_rated", "has_profiles")


def _flag_profiles(
    df: DataFrame, user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    df = flag_presence(df, user_profiles, "user_id", "has_user_profile")
    return flag_presence(df, business_profiles, "business_id", "has_business_profile")


def _count_by_key(df: DataFrame, is_invalid: Column) -> DataFrame:
    keys = [name for name in PAIR if name in df.columns]
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if(is_invalid).alias("n_bad")
    )
    return counts.withColumn(
        "null_key", reduce(or_, (F.col(key).isNull() for key in keys))
    )


def _report_row(
    table_name: str,
    counts: DataFrame,
    no_user_profile: Column,
    no_business_profile: Column,
) -> DataFrame:
    n_rows = F.col("n")
    metrics = {
        "n_rows": n_rows,
        "n_null_key": F.when(F.col("null_key"), n_rows),
        "n_repeats": F.when(~F.col("null_key"), n_rows - 1),
        "n_bad_values": F.col("n_bad"),
        "n_no_user_profile": F.when(no_user_profile, n_rows),
        "n_no_business_profile": F.when(no_business_profile, n_rows),
    }
    totals = (
        F.coalesce(F.sum(metric), F.lit(0)).alias(column)
        for column, metric in metrics.items()
    )
    return counts.agg(F.lit(table_name).alias("table_name"), *totals)


def quality_report(
    ratings: DataFrame,
    requests: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> DataFrame:
    """Return one row per input table with counts of null keys, duplicate keys, invalid values and missing profiles."""

    def summarize_pairs(
        table_name: str, df: DataFrame, is_invalid: Column
    ) -> DataFrame:
        return _report_row(
            table_name,
            _flag_profiles(
                _count_by_key(df, is_invalid), user_profiles, business_profiles
            ),
            F.col("user_id").isNotNull() & ~F.col("has_user_profile"),
            F.col("business_id").isNotNull() & ~F.col("has_business_profile"),
        )

    def summarize_profiles(table_name: str, df: DataFrame) -> DataFrame:
        features = (
            F.col(column) for column in df.columns if column not in ("seq", *PAIR)
        )
        is_invalid = reduce(or_, (~is_finite(feature) for feature in features))
        return _report_row(
            table_name, _count_by_key(df, is_invalid), F.lit(False), F.lit(False)
        )

    return (
        summarize_pairs("ratings", ratings, ~has_valid_stars())
        .union(
            summarize_pairs(
                "rating_requests",
                requests,
                F.col("stars").isNotNull() & ~has_valid_stars(),
            )
        )
        .union(summarize_profiles("user_profiles", user_profiles))
        .union(summarize_profiles("business_profiles", business_profiles))
    )


def coverage(
    ratings: DataFrame,
    requests: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> DataFrame:
    """Return the count and share of requests for each observed combination of ``COVERAGE_FLAGS``."""
    valid_ratings = ratings.filter(is_valid_rating())
    pairs = flag_presence(
        requests.groupBy(*PAIR).count(), valid_ratings, PAIR, "already_rated"
    )
    pairs = flag_presence(pairs, valid_ratings, "user_id", "user_known")
    pairs = _flag_profiles(pairs, user_profiles, business_profiles)
    pairs = flag_presence(pairs, valid_ratings, "business_id", "business_known")
    counts = (
        pairs.withColumn(
            "has_profiles", F.col("has_user_profile") & F.col("has_business_profile")
        )
        .groupBy(*COVERAGE_FLAGS)
        .agg(F.sum("count").alias("n_requests"))
    )
    # Four flags give at most 16 combinations, so the collected list stays small.
    return (
        counts.agg(
            F.collect_list(F.struct(*counts.columns)).alias("cases"),
            F.sum("n_requests").alias("total"),
        )
        .select(F.inline("cases"), "total")
        .select(*counts.columns, (F.col("n_requests") / F.col("total")).alias("share"))
    )
