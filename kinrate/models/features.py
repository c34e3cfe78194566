"""The seven user and business profile features used to train the rating models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, is_finite, is_valid_rating
from kinrate.operators.blocks import lookup_in_blocks
from kinrate.operators.joins import measure_key_skew, lookup_join
from kinrate.operators.ranking import latest_per_key, running_totals
from kinrate.runtime.scratch import materialize
from kinrate.runtime.settings import task_rows
from kinrate.runtime.threads import run_concurrently
from kinrate.sources.stored import publish
from kinrate.sources.tables import read_tables

# Feature name -> source profile column, in model input order.
USER_FEATURES = {
    "useful": "useful",
    "compliment_hot": "compliment_hot",
    "fans": "fans",
    "user_review_count": "review_count",
    "average_stars": "average_stars",
}
BUSINESS_FEATURES = {
    "business_review_count": "review_count",
    "business_stars": "stars",
}
FEATURES = (*USER_FEATURES, *BUSINESS_FEATURES)


def _latest_profile_features(
    profiles: DataFrame, key: str, features: dict[str, str]
) -> DataFrame:
    feature_columns = (
        F.col(column).cast("double").alias(name) for name, column in features.items()
    )
    return latest_per_key(
        profiles.dropna(subset=[key]).select(key, "seq", *feature_columns), key
    ).drop("seq")


def get_latest_user_features(user_profiles: DataFrame) -> DataFrame:
    """Return the features from each user's latest profile row (highest ``seq``)."""
    return _latest_profile_features(user_profiles, "user_id", USER_FEATURES)


def get_latest_business_features(business_profiles: DataFrame) -> DataFrame:
    """Return the features from each business's latest profile row (highest ``seq``)."""
    return _latest_profile_features(business_profiles, "business_id", BUSINESS_FEATURES)


def join_profile_features(
    ratings: DataFrame, profiles: DataFrame, join_key: str
) -> DataFrame:
    """Left join user or business features to the ratings, setting ``label`` to ``stars`` where a profile matches."""
    joined = lookup_join(ratings, profiles.withColumn("_found", F.lit(True)), join_key)
    return joined.withColumn("label", F.when(F.col("_found"), F.col("stars"))).drop(
        "_found"
    )


def _filter_complete_profiles(
    profiles: DataFrame, features: dict[str, str]
) -> DataFrame:
    return profiles.filter(reduce(and_, (is_finite(F.col(name)) for name in features)))


@dataclass(frozen=True)
class Profiles:
    """The latest user and business profiles, restricted to those whose features are all non-null and finite."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def build(cls, user_profiles: DataFrame, business_profiles: DataFrame) -> Profiles:
        users, businesses = run_concurrently(
            user_profiles.sparkSession,
            lambda: materialize(
                _filter_complete_profiles(
                    get_latest_user_features(user_profiles), USER_FEATURES
                )
            ),
            lambda: materialize(
                _filter_complete_profiles(
                    get_latest_business_features(business_profiles), BUSINESS_FEATURES
                )
            ),
        )
        return cls(users, businesses)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Profiles:
        """Build profiles from the tables stored in ``data_dir``."""
        return cls.build(
            *read_tables(spark, data_dir, "user_profiles", "business_profiles")
        )

    def narrowed_to(self, df: DataFrame) -> Profiles:
        """Filter to the profiles referenced by ``df``, to avoid shuffling all profiles for a small batch."""
        return Profiles(
            self.users.join(df.select("user_id").distinct(), "user_id", "left_semi"),
            self.businesses.join(
                df.select("business_id").distinct(), "business_id", "left_semi"
            ),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns and a ``complete`` flag. All features are null if either profile is missing."""
        joined = lookup_join(
            lookup_join(df, self.businesses, "business_id"), self.users, "user_id"
        )
        is_complete = (
            F.col("average_stars").isNotNull() & F.col("business_stars").isNotNull()
        )
        feature_columns = (
            F.when(is_complete, F.col(name)).alias(name) for name in FEATURES
        )
        return joined.select(
            *df.columns, *feature_columns, is_complete.alias("complete")
        )

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns, keeping only rows that match both profiles. The smaller table is joined first."""
        joined = lookup_join(
            lookup_join(df, self.businesses, "business_id", "inner"),
            self.users,
            "user_id",
            "inner",
        )
        return joined.select(*df.columns, *FEATURES)

    def training_rows(self, ratings: DataFrame) -> DataFrame:
        """Return the ``FEATURES`` and ``stars`` of every valid rating that matches both profiles.

        If the ratings do not fit in one task, they are joined in blocks so that they are shuffled in compressed form.
        """
        valid_ratings = ratings.filter(is_valid_rating()).select(*PAIR, "stars")
        business_skew = measure_key_skew(valid_ratings, "business_id")
        if business_skew.n_rows <= task_rows(ratings.sparkSession):
            return self.complete_rows(valid_ratings).select(*FEATURES, "stars")
        joined = lookup_in_blocks(
            valid_ratings, self.businesses, "business_id", business_skew
        )
        return lookup_in_blocks(
            joined, self.users, "user_id", measure_key_skew(valid_ratings, "user_id")
        ).select(*FEATURES, "stars")


def export_training_table(
    ratings: DataFrame, profiles: Profiles, path: str
) -> DataFrame:
    """Write every rating with its ``FEATURES`` and ``label`` (null for incomplete rows) and return the stored table."""
    label = F.when(F.col("complete"), F.col("stars"))
    return publish(
        profiles.attach(ratings).select("seq", *PAIR, *FEATURES, label.alias("label")),
        path,
    )


def build_feature_vectors(
    requests: DataFrame, ratings: DataFrame, profiles: Profiles
) -> DataFrame:
    """Add a ``features`` array. Incomplete requests get the training means and are flagged as ``imputed``."""
    means = (
        profiles.training_rows(ratings).agg(*(F.avg(name) for name in FEATURES)).first()
    )
    imputed_features = F.lit(None if means[0] is None else list(means))
    return profiles.attach(requests).select(
        *requests.columns,
        F.when(F.col("complete"), F.array(*FEATURES))
        .otherwise(imputed_features)
        .alias("features"),
        (~F.col("complete")).alias("imputed"),
    )


def summarize_features(
    ratings: DataFrame, requests: DataFrame, profiles: Profiles
) -> DataFrame:
    """Compute each feature's training summary statistics, correlation with ``stars`` and mean over the requests."""
    feature_rows = profiles.training_rows(ratings).unionByName(
        profiles.complete_rows(requests).select(
            *(F.col(name).alias(f"requested_{name}") for name in FEATURES)
        ),
        allowMissingColumns=True,
    )
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_rows"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.try_divide(
                F.covar_samp(name, "stars"),
                F.stddev_samp(name) * F.stddev_samp("stars"),
            ).alias("label_correlation"),
            F.avg(f"requested_{name}").alias("request_mean"),
        )
        for name in FEATURES
    )
    return feature_rows.agg(F.array(*feature_stats).alias("figures")).select(
        F.inline("figures")
    )


def compute_percentiles(training_df: DataFrame) -> DataFrame:
    """Compute each feature's exact nearest-rank percentiles for ``pct`` from 1 to 99.

    The features have low cardinality, so counting rows per distinct value is cheap and avoids merging
    every task's quantile sketch in a single task.
    """
    counts = (
        training_df.unpivot([], list(FEATURES), "feature", "cut_value")
        .groupBy("feature", "cut_value")
        .count()
    )
    in_rank_range = "pct * count_in_all between 100 * (count_so_far - count) + 1 and 100 * count_so_far"
    return running_totals(counts, ["feature"], ["cut_value"], ["count"]).selectExpr(
        "feature",
        f"explode(filter(sequence(1, 99), pct -> {in_rank_range})) AS pct",
        "cut_value",
    )
