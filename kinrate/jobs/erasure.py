"""Erase closed accounts' ratings from the stored history and all derived tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.functions.validity import has_ids
from kinrate.jobs.similar_pairs import filter_pairs_by_owners
from kinrate.operators.joins import flag_presence, lookup_join
from kinrate.operators.set_join import THRESHOLD, SimilarityCriteria, exact_pairs
from kinrate.operators.sets import (
    BUSINESS_PAIR,
    OWNERS,
    as_business_pairs,
    to_audience_links,
)
from kinrate.operators.statistics import rating_means
from kinrate.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_and_count,
    scratch_scope,
)
from kinrate.runtime.threads import run_concurrently
from kinrate.sources.stored import StoredTable, superseded_paths
from kinrate.sources.tables import SCHEMAS

MEANS_SCHEMA = "n_ratings bigint, n_partners bigint, mean_stars double"
PAIRS_SCHEMA = "business_id_1 string, business_id_2 string, similarity double"

log = logging.getLogger(__name__)


class HistoryStore:
    """Stores the ``ratings`` history and its derived ``user_means``, ``business_means`` and similar ``pairs``.

    The ratings table is committed last. If a job is interrupted before then, a rerun finds the same accounts
    to erase and recomputes the derived rows from the retained ratings.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = THRESHOLD
    ) -> None:
        self.spark = spark
        self.likeness = SimilarityCriteria(threshold)
        self.ratings = StoredTable(spark, f"{path}/ratings", SCHEMAS["ratings"])
        self.user_means, self.business_means = (
            StoredTable(
                spark,
                f"{path}/{entity}_means",
                f"{entity}_id string, {MEANS_SCHEMA}",
                [f"{entity}_id"],
            )
            for entity in ("user", "business")
        )
        self.pairs = StoredTable(spark, f"{path}/pairs", PAIRS_SCHEMA, BUSINESS_PAIR)

    def rebuild(self, ratings: DataFrame) -> None:
        """Overwrite the history with ``ratings`` and recompute all derived tables."""
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                lambda: self.pairs.replace(
                    as_business_pairs(
                        self._search(to_audience_links(ratings)), "similarity"
                    )
                ),
                lambda: self.user_means.replace(rating_means(ratings, "user_id")),
                lambda: self.business_means.replace(
                    rating_means(ratings, "business_id")
                ),
            )
            self.ratings.replace(ratings)

    def erase_all_but(self, profiles: DataFrame) -> DataFrame:
        """Erase the ratings of users missing from ``profiles`` and return a before/after report per business.

        Ratings with a null user ID are retained. The two tables containing user IDs are rewritten, and older
        versions written by this instance are purged. Versions from other runs are logged and listed by ``leftovers``.
        """
        report = materialize_with_cleanup(self.spark, lambda: self._erase(profiles))
        for table in (self.ratings, self.user_means):
            table.purge()
        if stale_paths := self.leftovers():
            log.warning(
                "The erasure is not complete until these older versions are deleted: %s",
                " ".join(stale_paths),
            )
        return report

    def leftovers(self) -> list[str]:
        """Return the paths of older versions that may still contain erased rows, in a safe deletion order."""
        return [
            path
            for table in (self.ratings, self.user_means)
            for path in superseded_paths(self.spark, table.path)
        ]

    def _search(self, links: DataFrame) -> DataFrame:
        return exact_pairs(links, self.likeness)

    def _erase(self, profiles: DataFrame) -> DataFrame:
        ratings = self.ratings.read()
        old_means = self.business_means.read()
        old_pairs = self.pairs.read()
        raters, active_users = (
            df.select("user_id").dropna().distinct() for df in (ratings, profiles)
        )
        closed_accounts, n_closed = materialize_and_count(
            raters.join(active_users, "user_id", "left_anti")
        )
        flagged_ratings = flag_presence(
            ratings, closed_accounts, "user_id", "is_erased"
        )
        flagged_ratings = materialize(flagged_ratings) if n_closed else flagged_ratings
        count_exprs = F.count_if("is_erased").alias("n_erased"), F.count_if(
            ~F.col("is_erased")
        ).alias("n_kept")
        report = materialize(
            flagged_ratings.filter(has_ids()).groupBy("business_id").agg(*count_exprs)
        )
        if n_closed:
            retained_ratings = flagged_ratings.filter("NOT is_erased").drop("is_erased")
            affected_ids = report.filter("n_erased > 0").select("business_id")
            run_concurrently(
                self.spark,
                lambda: self._correct_pairs(
                    to_audience_links(retained_ratings), affected_ids.toDF("owner")
                ),
                lambda: self._correct_means(retained_ratings, affected_ids),
                lambda: self.user_means.replace(
                    self.user_means.read().join(closed_accounts, "user_id", "left_anti")
                ),
            )
            self.ratings.replace(retained_ratings)
        for name, means in (
            ("old_mean", old_means),
            ("new_mean", self.business_means.read()),
        ):
            report = report.join(
                means.select("business_id", F.col("mean_stars").alias(name)),
                "business_id",
                "left",
            )
        pair_counts = _count_pairs(old_pairs, self.pairs.read())
        return report.join(pair_counts, "business_id", "left").fillna(
            0, pair_counts.columns[1:]
        )

    def _correct_means(self, ratings: DataFrame, affected_ids: DataFrame) -> None:
        means = materialize(
            rating_means(
                lookup_join(ratings, affected_ids, "business_id", "left_semi"),
                "business_id",
            )
        )
        self.business_means.upsert(
            means, delete=affected_ids.join(means, "business_id", "left_anti")
        )

    def _correct_pairs(self, links: DataFrame, affected_ids: DataFrame) -> None:
        """Upsert or delete the pairs in which a business lost a rater, since no other pair can change.

        The similarity join runs over all sets: prefiltering to those sharing a rater with an affected
        business would shuffle more data.
        """
        new_pairs = materialize(
            filter_pairs_by_owners(self._search(links), affected_ids)
        )
        stale_pairs = filter_pairs_by_owners(
            self.pairs.read().toDF(*OWNERS, "similarity"), affected_ids
        ).join(new_pairs, list(OWNERS), "left_anti")
        self.pairs.upsert(
            as_business_pairs(new_pairs, "similarity"),
            delete=as_business_pairs(stale_pairs),
        )


def _count_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return ``old_n_similar``, ``new_n_similar`` and ``n_added_pairs`` for each ``business_id`` in a pair."""
    joined = old_pairs.toDF(*BUSINESS_PAIR, "old").join(
        new_pairs.toDF(*BUSINESS_PAIR, "new"), list(BUSINESS_PAIR), "full"
    )
    return (
        joined.withColumn("business_id", F.explode(F.array(*BUSINESS_PAIR)))
        .groupBy("business_id")
        .agg(
            F.count("old").alias("old_n_similar"),
            F.count("new").alias("new_n_similar"),
            F.count_if(F.isnull("old")).alias("n_added_pairs"),
        )
    )
