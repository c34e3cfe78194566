"""Persisted audience sketches, updated incrementally without rereading historical ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrate.operators.audience import (
    estimate_audiences,
    merge_sketches,
    sketch_audiences,
)
from kinrate.sources.stored import StoredTable


class AudienceStore:
    """Stores one sketch of distinct raters per business in ``table``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            path,
            "business_id string, sketch binary",
            ["business_id"],
            "business_id",
        )

    def add(self, ratings: DataFrame) -> None:
        """Merge the raters in ``ratings`` into each business's sketch. Adding a rater is idempotent."""
        existing_sketches = self.table.matching(ratings)
        self.table.upsert(merge_sketches(existing_sketches, sketch_audiences(ratings)))

    def estimates(self) -> DataFrame:
        return estimate_audiences(self.table.read())
