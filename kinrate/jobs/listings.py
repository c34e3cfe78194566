"""Deduplicate business listings in a copy of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, is_valid_rating
from kinrate.operators.grouping import cluster_similar_owners
from kinrate.operators.joins import lookup_join
from kinrate.operators.set_join import THRESHOLD
from kinrate.operators.sets import SetFamily, to_audience_links
from kinrate.runtime.scratch import scratch_scope
from kinrate.sources.stored import publish


def merge_listings(
    ratings: DataFrame, path: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Merge the ratings of each connected component of businesses with similar audiences under its smallest ID.

    ``<path>/survivors`` maps each duplicate ``business_id`` to its ``surviving_id``. ``<path>/ratings``, which
    is returned, has one row per user and surviving business: the ``seq``, ``stars`` and ``source_business_id``
    of the latest valid rating, plus the merged counts ``n_ratings`` and ``n_listings``. A rerun overwrites both.
    """
    with scratch_scope(ratings.sparkSession):
        clusters = cluster_similar_owners(
            SetFamily.build(to_audience_links(ratings)), threshold
        ).toDF("business_id", "surviving_id")
        id_mapping = publish(
            clusters.filter(F.col("business_id") != F.col("surviving_id")),
            f"{path}/survivors",
        )
    latest_per_listing = (
        ratings.filter(is_valid_rating())
        .groupBy(*PAIR)
        .agg(
            F.max("seq").alias("last_seq"),
            F.max_by("stars", "seq").alias("last_stars"),
            F.count("*").alias("n"),
        )
    )
    merged = (
        lookup_join(latest_per_listing, id_mapping, "business_id")
        .withColumnRenamed("business_id", "listing")
        .groupBy("user_id", F.coalesce("surviving_id", "listing").alias("business_id"))
        .agg(
            F.max("last_seq").alias("seq"),
            F.max_by("last_stars", "last_seq").alias("stars"),
            F.max_by("listing", "last_seq").alias("source_business_id"),
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_listings"),
        )
    )
    return publish(merged, f"{path}/ratings")
