"""Streaming jobs that incrementally update MinHash signatures and similar pairs as ratings arrive.

Adding a rater is idempotent for both, so these jobs need no deduplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrate.functions.minhash import MinHash
from kinrate.jobs.signatures import SignatureStore
from kinrate.jobs.similar_pairs import SimilarPairStore
from kinrate.operators.set_join import THRESHOLD
from kinrate.streaming.job import SEED_VERSION, StreamJob


class Signatures(StreamJob):
    """Maintains each business's MinHash signature without storing its raters."""

    def __init__(
        self, spark: SparkSession, path: str, minhash: MinHash | None = None
    ) -> None:
        super().__init__(spark, path)
        self.store = SignatureStore(spark, path, minhash)

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the signatures from historical ratings. No-op if the stream already has state."""
        if self.store.table.is_new():
            self.store.add(ratings, SEED_VERSION)

    def commit(self, batch: DataFrame, version: int) -> None:
        self.store.add(batch, version)

    def result(self) -> DataFrame:
        return self.store.table.read()


class SimilarBusinesses(StreamJob):
    """Maintains pairs of businesses with similar rater sets, deleting pairs that fall below the threshold."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = THRESHOLD
    ) -> None:
        super().__init__(spark, path)
        self.store = SimilarPairStore(spark, path, threshold)

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the pairs from historical ratings. No-op if the stream already has state."""
        if self.store.links.is_new():
            self.store.rebuild(ratings, SEED_VERSION)

    def commit(self, batch: DataFrame, version: int) -> None:
        self.store.add(batch, version)

    def result(self) -> DataFrame:
        return self.store.pairs()
