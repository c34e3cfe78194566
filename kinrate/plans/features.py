"""Queries that build and describe the models' input features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.models import features
from kinrate.models.features import FEATURES, Profiles
from kinrate.models.timeline import compute_prior_features, build_timeline
from kinrate.plans.definitions import PROFILES, USABLE, USABLE_EVENTS
from kinrate.runtime.scratch import scratch_path
from kinrate.sources.stored import publish
from kinrate.sources.tables import read_requests, read_table, read_tables

_FEATURE_LIST = ", ".join(FEATURES)

_FEATURED = f"""
{PROFILES},
featured AS (
    SELECT *, coalesce({" AND ".join(f"isfinite({name})" for name in FEATURES)}, false) AS complete
    FROM (
        SELECT r.*, useful::DOUBLE AS useful, compliment_hot::DOUBLE AS compliment_hot, fans::DOUBLE AS fans,
               u.review_count::DOUBLE AS user_review_count, average_stars,
               b.review_count::DOUBLE AS business_review_count, b.stars AS business_stars
        FROM (SELECT false AS requested, * FROM ratings UNION ALL SELECT true, * FROM rating_requests) r
        LEFT JOIN users u ON u.user_id = r.user_id
        LEFT JOIN businesses b ON b.business_id = r.business_id
    )
),
training AS (SELECT * FROM featured WHERE NOT requested AND complete AND stars BETWEEN 1 AND 5)"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user profile features to every rating, as input for a user-only model."""
    ratings, profiles = read_tables(spark, data_dir, "ratings", "user_profiles")
    return features.join_profile_features(
        ratings, features.get_latest_user_features(profiles), "user_id"
    ).select(
        "seq",
        "user_id",
        "useful",
        F.col("user_review_count").alias("review_count"),
        "average_stars",
        "label",
    )


USER_FEATURES_SQL = f"""
WITH {PROFILES}
SELECT r.seq, r.user_id, useful::DOUBLE AS useful, review_count::DOUBLE AS review_count, average_stars,
       if(u.user_id IS NULL, NULL, r.stars) AS label
FROM ratings r LEFT JOIN users u ON u.user_id = r.user_id
"""


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join business profile features to every rating, as input for a business-only model."""
    ratings, profiles = read_tables(spark, data_dir, "ratings", "business_profiles")
    return features.join_profile_features(
        ratings, features.get_latest_business_features(profiles), "business_id"
    ).select(
        "seq",
        "user_id",
        "business_id",
        F.col("business_review_count").alias("review_count"),
        "business_stars",
        "label",
    )


BUSINESS_FEATURES_SQL = f"""
WITH {PROFILES}
SELECT r.seq, r.user_id, r.business_id, review_count::DOUBLE AS review_count, b.stars AS business_stars,
       if(b.business_id IS NULL, NULL, r.stars) AS label
FROM ratings r LEFT JOIN businesses b ON b.business_id = r.business_id
"""


def training_features(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store every rating with its seven features and label, all null unless both profiles are complete."""
    ratings = read_table(spark, data_dir, "ratings")
    profiles = Profiles.read(spark, data_dir)
    return features.export_training_table(
        ratings, profiles, store_path or scratch_path(spark, "features")
    )


TRAINING_FEATURES_SQL = f"""
WITH {_FEATURED}
SELECT seq, user_id, business_id, {", ".join(f"if(complete, {name}, NULL) AS {name}" for name in FEATURES)},
       if(complete, stars, NULL) AS label
FROM featured WHERE NOT requested
"""


def point_in_time_features(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store every rating and feed event with the count and mean of prior ratings for its user and business."""
    prior_features = compute_prior_features(
        build_timeline(*read_tables(spark, data_dir, "ratings", "rating_feed"))
    )
    return publish(prior_features, store_path or scratch_path(spark, "features"))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH {USABLE}, {USABLE_EVENTS},
timeline AS (
    SELECT *, row_number() OVER (ORDER BY source = 'feed', received_at, source_id) AS place
    FROM (
        SELECT 'history' AS source, seq AS source_id, * FROM usable
        UNION ALL BY NAME SELECT 'feed' AS source, event_id AS source_id, * FROM usable_events
    )
)
SELECT source, source_id, user_id, business_id,
       count(*) OVER of_user AS user_review_count, avg(stars) OVER of_user AS average_stars,
       count(*) OVER of_business AS business_review_count, avg(stars) OVER of_business AS business_stars, stars AS label
FROM timeline
WINDOW of_user AS (PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_business AS (PARTITION BY business_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for every request, imputing the training means where a profile is missing."""
    ratings = read_table(spark, data_dir, "ratings")
    return features.build_feature_vectors(
        read_requests(spark, data_dir), ratings, Profiles.read(spark, data_dir)
    )


REQUEST_FEATURES_SQL = f"""
WITH {_FEATURED},
means AS (SELECT [{", ".join(f"avg({name})" for name in FEATURES)}] FROM training HAVING count(*) > 0)
SELECT seq, user_id, business_id, if(complete, [{_FEATURE_LIST}], (FROM means)) AS features, NOT complete AS imputed
FROM featured WHERE requested
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training statistics, its correlation with the label and its mean over the requests."""
    ratings = read_table(spark, data_dir, "ratings")
    return features.summarize_features(
        ratings, read_requests(spark, data_dir), Profiles.read(spark, data_dir)
    )


FEATURE_SUMMARY_SQL = f"WITH {_FEATURED}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_rows, min({name}) AS min_value, max({name}) AS max_value,
           avg({name}) AS mean_value, stddev_samp({name}) AS std_value,
           nullif(corr({name}, stars), 'NaN') AS label_correlation,
           (SELECT avg(f.{name}) FROM featured f WHERE f.requested AND f.complete) AS request_mean
    FROM training
    """ for name in FEATURES)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles 1 to 99 of each feature in the training set, for split points and outlier thresholds."""
    return features.compute_percentiles(
        Profiles.read(spark, data_dir).training_rows(
            read_table(spark, data_dir, "ratings")
        )
    )


FEATURE_QUANTILES_SQL = f"""
WITH {_FEATURED},
placed AS (
    SELECT feature, value, sum(count(*)) OVER (PARTITION BY feature ORDER BY value) AS n_up_to
    FROM (UNPIVOT training ON {_FEATURE_LIST} INTO NAME feature VALUE value) GROUP BY feature, value
)
SELECT feature, pct::INT AS pct, min(value) AS cut_value
FROM placed JOIN range(1, 100) t(pct) ON 100 * n_up_to >= pct * (SELECT count(*) FROM training)
GROUP BY feature, pct
"""
