"""Streaming ingestion of new and modified rating files from a directory."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from kinrate.jobs.loading import LoadPolicy, RatingArchive
from kinrate.runtime.scratch import scratch_scope
from kinrate.sources.csv_lines import parse_ratings
from kinrate.sources.lines import stream_files
from kinrate.streaming.job import StreamJob

RESCAN_INTERVAL_SECONDS = 600.0


class RatingFileLoader(StreamJob):
    """Ingests each line of the files in a ``lines.stream_files`` stream into a ``RatingArchive`` exactly once.

    The archive identifies files by content rather than batch id, so files can also be loaded manually
    while the stream is stopped. Files must arrive atomically: write them elsewhere, then move them in.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: LoadPolicy = LoadPolicy()
    ) -> None:
        super().__init__(spark, path)
        self.archive = RatingArchive(spark, path)
        self.policy = policy
        self._writing = threading.Lock()

    def watch(
        self,
        folder: str,
        interval: str | None = None,
        rescan_seconds: float = RESCAN_INTERVAL_SECONDS,
    ) -> None:
        """Stream a directory via ``start``, rescanning it at the end and, if ``interval`` is set, periodically."""
        query = self.start(
            stream_files(self.spark, folder, self.policy.files_per_batch), interval
        )
        try:
            while interval and not query.awaitTermination(rescan_seconds):
                self.sweep(folder)
            query.awaitTermination()
        finally:
            query.stop()
        self.sweep(folder)

    def sweep(self, folder: str) -> None:
        """Rescan for modified files and load or reject them, since Spark's file source never rereads a path.

        Files with an unchanged size and modification time are not opened.
        """
        with self._writing, scratch_scope(self.spark):
            self.archive.load(folder, self.policy)

    def land(self, batch: DataFrame) -> DataFrame:
        return parse_ratings(batch, self.spark)

    def commit(self, batch: DataFrame, version: int) -> None:
        with self._writing:
            self.archive.add_batch(batch, self.policy)

    def result(self) -> DataFrame:
        return self.archive.outcomes()
