"""Streaming jobs over the rating feed, which delivers late, out-of-order and duplicate events.

No job uses a watermark, so events are processed and deduplicated no matter how late they
arrive. State therefore grows with the feed and should be kept in the RocksDB state store,
which ``StreamJob.start`` selects unless the session configures another provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, event_order, is_valid_rating
from kinrate.jobs.loading import PAIR_SCHEMA
from kinrate.operators.ranking import latest_per_key
from kinrate.operators.statistics import unpivot_entities
from kinrate.sources.stored import StoredTable
from kinrate.sources.tables import SCHEMAS
from kinrate.streaming.job import SEED_VERSION, StreamJob

MAX_DELAY_HOURS = 48


class LatestRatings(StreamJob):
    """Maintains the latest rating per user and business. An older event never overwrites a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = StoredTable(
            spark,
            f"{path}/ratings",
            f"{PAIR_SCHEMA}, event_id bigint, stars double",
            PAIR,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return latest_per_key(
            stream.filter(is_valid_rating()).select(
                *PAIR, "event_id", "stars", "rated_at"
            ),
            PAIR,
            event_order(),
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        self.table.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.table.read()


class _RunningMeans(StreamJob):
    """Maintains the count and sum of stars over deduplicated events, grouped by the ``key_schema`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, spread_by: str, **key_schema: str
    ) -> None:
        super().__init__(spark, path)
        key_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in key_schema.items()
        )
        schema = f"{key_ddl}, n_ratings bigint, total double"
        self.totals = StoredTable(
            spark, f"{path}/totals", schema, list(key_schema), spread_by
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_rating()).dropDuplicates(["event_id"])

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .withColumn("mean_stars", F.col("total") / F.col("n_ratings"))
            .drop("total")
        )

    def _add(self, ratings: DataFrame, version: int) -> None:
        key = self.totals.key
        deltas = ratings.groupBy(*key).agg(
            F.count("*").alias("n_ratings"), F.sum("stars").alias("total")
        )
        sums = (F.sum(name).alias(name) for name in ("n_ratings", "total"))
        self.totals.upsert(
            deltas.unionByName(self.totals.matching(deltas)).groupBy(*key).agg(*sums),
            version,
        )


class RatingMeans(_RunningMeans):
    """Maintains the mean rating of every user and business, used as cold-start fallbacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "entity_id", side="string", entity_id="string")

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the totals from historical ratings. No-op if the stream already has state."""
        self.commit(ratings.filter(is_valid_rating()), SEED_VERSION)

    def commit(self, batch: DataFrame, version: int) -> None:
        self._add(unpivot_entities(batch, "stars"), version)


class DailyRatings(_RunningMeans):
    """Maintains the rating count and mean per business and UTC event date.

    Events with no event time, or first received more than ``max_delay_hours`` after it, are quarantined
    in ``set_aside``. The check uses only the event's own fields, so it is independent of delivery order.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay_hours: int = MAX_DELAY_HOURS
    ) -> None:
        super().__init__(
            spark, path, "business_id", business_id="string", rated_day="date"
        )
        self.max_delay_hours = max_delay_hours
        self.set_aside = StoredTable(
            spark, f"{path}/set_aside", f"{SCHEMAS['rating_feed']}, reason string"
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        deadline = F.col("rated_at") + F.expr(
            f"interval {self.max_delay_hours:d} hours"
        )
        reason = F.when(F.isnull("rated_at"), "no_time").when(
            F.col("received_at") > deadline, "too_late"
        )
        self.set_aside.append(
            batch.withColumn("reason", reason).filter(reason.isNotNull()), version
        )
        self._add(
            batch.filter(reason.isNull()).withColumn(
                "rated_day", F.to_date("rated_at")
            ),
            version,
        )
