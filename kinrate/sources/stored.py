"""Versioned Parquet tables with atomic commits, supporting upserts without a table format.

A commit writes a new directory and then creates an empty marker file that references it. Readers see
only committed directories, so an interrupted write leaves the table unchanged. An upsert writes only
the changed rows, which are merged with older rows on read. Concurrent writers are not supported.

When ``spread_by`` is set, large commits are hash-partitioned by that column, so a lookup of a few
values reads only a few partitions.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinrate.operators.blocks import VALUES_PER_ID, block_count, rebalance_by_block
from kinrate.operators.joins import lookup_join
from kinrate.operators.ranking import latest_per_key
from kinrate.runtime import files
from kinrate.runtime.scratch import (
    COMPRESSION,
    discard,
    materialize_and_count,
    materialize_observed,
    shuffles_released,
)
from kinrate.runtime.settings import shard_size, task_rows

MAX_SEGMENTS = 16
BASE_TO_CHANGES = 4
MAX_PARTS = 1 << 14
PLAIN_TYPES = {"string", "bigint", "int", "double", "boolean"}


class _Segment(NamedTuple):
    """A data directory containing the net changes of versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str

    @property
    def marker(self) -> str:
        return f"{self.first:010d}.{self.last:010d}.{self.folder}"

    @property
    def n_parts(self) -> int:
        """The partition count from the directory name (``data-64-<random>``), or 1 if unpartitioned."""
        _, *count, _ = self.folder.split("-")
        return int(count[0]) if count else 1


def _list_segments(spark: SparkSession, path: str) -> list[_Segment]:
    markers = (name.split(".") for name in files.list_names(spark, f"{path}/_commits"))
    return [_Segment(int(first), int(last), folder) for first, last, folder in markers]


def part_count(spark: SparkSession, n_rows: int) -> int:
    """Return a power of two near ``sqrt(n_rows) / 4``, so partition count and size grow at the same rate."""
    return (
        min(1 << (math.isqrt(n_rows) // 4).bit_length(), MAX_PARTS)
        if n_rows > shard_size(spark)
        else 1
    )


def _minimal_segment_cover(segments: Sequence[_Segment]) -> list[_Segment]:
    """Return the fewest segments needed to reconstruct the table, oldest first."""
    active_segments: list[_Segment] = []
    for segment in sorted(segments, key=lambda segment: (-segment.last, segment.first)):
        if not active_segments or segment.last < active_segments[0].first:
            active_segments.insert(0, segment)
    return active_segments


class StoredTable:
    """A versioned table at ``path`` that holds one row per ``key``, or is append-only if it has no key.

    Versions start at 0. A write with an explicit version is skipped if the table has already reached
    that version, which makes replaying a streaming batch idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        spread_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.spread_by = spread_by
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._written: dict[_Segment, tuple[files.ManagedPath, files.ManagedPath]] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 before the first commit."""
        return max(
            (segment.last for segment in _list_segments(self.spark, self.path)),
            default=-1,
        )

    def is_new(self) -> bool:
        """Return True if the table has no commits."""
        return self.version() < 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table. The DataFrame does not reflect later commits."""
        return self._visible(self._overlay(self._chain()))

    def matching(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``df`` on the ``on`` columns, which default to the table's key.

        Joining a small batch to this result avoids shuffling the whole table. If the table is
        partitioned by one of the join keys, partitions that cannot contain a match are pruned.
        """
        join_keys = list(on) or self.key
        segments = self._chain()
        keys_df = df.select(*join_keys).distinct()
        parts = None
        max_n_parts = max((segment.n_parts for segment in segments), default=1)
        if self.spread_by in join_keys and max_n_parts > 1:
            keys_df, metrics = materialize_observed(
                keys_df, parts=F.collect_set(self._part(max_n_parts))
            )
            parts = metrics["parts"]
        return lookup_join(
            self._visible(self._overlay(segments, parts)),
            keys_df,
            join_keys,
            "left_semi",
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the rows of an append-only table that were committed after ``version``."""
        newer_df = self._scan(
            [segment for segment in self._chain() if segment.last > version]
        )
        return self._visible(newer_df.filter(F.col("_version") > version))

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if the table has been rewritten since."""
        is_rewritten = any(base.last > version for base in self._chain()[:1])
        return None if is_rewritten else self.written_since(version)

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a column that increases with every append, scanning only the newest rows."""
        maxima = (
            self._scan([segment]).agg(F.max(column)).first()[0]
            for segment in reversed(self._chain())
        )
        return next((value for value in maxima if value is not None), None)

    def replace(
        self, df: DataFrame, version: int | None = None, n_rows: int | None = None
    ) -> None:
        """Overwrite the table with ``df``. Passing ``n_rows`` lets a partitioned table skip the staging write."""
        df, n_parts = self._conform(df), None
        if self.spread_by is not None and n_rows is not None:
            n_parts = part_count(self.spark, n_rows)
            df = self._by_part(df, n_parts, n_rows)
        self._commit(df, version, replaces=True, n_parts=n_parts)

    def clear(self, version: int | None = None) -> None:
        """Truncate the table by committing an empty version."""
        self.replace(self._scan([]), version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to a table without a key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._commit(self._conform(df), version)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df``, which must be unique by key, and remove the disjoint keys in ``delete``."""
        if not self.key:
            raise ValueError("a table without a key takes appends, not upserts")
        changes = self._conform(df)
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, version)

    def purge(self) -> None:
        """Delete superseded commits written by this instance. See ``superseded_paths`` for those of other runs."""
        active_segments = self._chain()
        for segment in [
            segment for segment in self._written if segment not in active_segments
        ]:
            for path in self._written.pop(segment):
                path.remove()

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~F.col("_deleted")).select(*self.schema.names)

    def _part(self, n_parts: int) -> Column:
        value = F.col(self.spread_by).cast(self.schema[self.spread_by].dataType)
        return F.pmod(F.xxhash64(value), F.lit(n_parts)).cast("int")

    def _by_part(self, df: DataFrame, n_parts: int, n_rows: int = 0) -> DataFrame:
        """Rebalance so several tasks can write a skewed partition, compressing inputs known to be large."""
        if n_parts == 1:
            return df
        if (
            n_rows > task_rows(self.spark)
            and {dtype for _, dtype in df.dtypes} <= PLAIN_TYPES
        ):
            n_blocks = block_count(self.spark, n_rows * len(df.columns) * VALUES_PER_ID)
            return rebalance_by_block(df, self._part(n_parts) % n_blocks)
        return (
            df.withColumn("part", self._part(n_parts))
            .hint("rebalance", "part")
            .drop("part")
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        return df.select(*columns, F.lit(False).alias("_deleted"))

    def _chain(self) -> list[_Segment]:
        return _minimal_segment_cover(_list_segments(self.spark, self.path))

    def _scan(
        self, segments: Sequence[_Segment], parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the segments, optionally pruned to a superset of ``parts`` (ids in the finest partitioning)."""
        folders = [
            folder for segment in segments for folder in self._folders(segment, parts)
        ]
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*folders).filter(F.lit(bool(folders)))

    def _folders(self, segment: _Segment, parts: Collection[int] | None) -> list[str]:
        """Return the directories to read. Unlike a filter, explicit paths avoid listing the other partitions."""
        folder = f"{self.path}/{segment.folder}"
        partition_dirs = {f"part={part % segment.n_parts}" for part in parts or ()}
        if parts is None or len(partition_dirs) == segment.n_parts:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, folder)
            if name in partition_dirs
        ]

    def _overlay(
        self, segments: Sequence[_Segment], parts: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key, including tombstones. The large base segment is only filtered."""
        if not self.key or len(segments) < 2:
            return self._scan(segments, parts)
        changes = self._scan(segments[1:], parts)
        unchanged_df = self._scan(segments[:1], parts).join(
            changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes
            if len(segments) == 2
            else latest_per_key(changes, self.key, "_version")
        )

    def _commit(
        self,
        df: DataFrame,
        version: int | None,
        replaces: bool = False,
        n_parts: int | None = None,
    ) -> None:
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        df = df.withColumn("_version", F.lit(version).cast("long"))
        self._write(df, 0 if replaces else current_version + 1, version, n_parts)
        segments = self._chain()
        if len(segments) > MAX_SEGMENTS:
            self._compact(segments)

    def _write(
        self, df: DataFrame, first: int, last: int, n_parts: int | None = None
    ) -> None:
        """Write a segment and its marker. If ``n_parts`` is given, ``df`` is assumed to be shuffled by partition."""
        is_staged = self.spread_by is not None and n_parts is None
        df, n_rows = materialize_and_count(df) if is_staged else (df, 0)
        n_parts = n_parts or part_count(self.spark, n_rows)
        folder = files.ManagedPath.fresh(
            self.spark, self.path, "data" if n_parts == 1 else f"data-{n_parts}"
        )
        with shuffles_released(df.sparkSession):
            if n_parts == 1:
                df.write.parquet(folder.path, compression=COMPRESSION)
            else:
                output_df = (
                    self._by_part(df, n_parts) if is_staged else df
                ).withColumn("part", self._part(n_parts))
                writer = output_df.sortWithinPartitions(
                    "part", self.spread_by
                ).write.partitionBy("part")
                writer.parquet(folder.path, compression=COMPRESSION)
        if is_staged:
            discard(df)
        segment = _Segment(first, last, folder.name)
        self._written[segment] = (
            files.ManagedPath.touch(
                self.spark, f"{self.path}/_commits/{segment.marker}"
            ),
            folder,
        )

    def _compact(self, segments: Sequence[_Segment]) -> None:
        """Compact the delta segments into one, or merge them into the base once they are large relative to it.

        Segments written by this instance and superseded by an earlier compaction are deleted only now,
        which gives readers of older versions a full compaction cycle to finish.
        """
        self.purge()
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, f"{self.path}/{segment.folder}")
            for segment in segments
        )
        if sum(delta_sizes) * BASE_TO_CHANGES >= base_size:
            self._write(
                self._overlay(segments).filter(~F.col("_deleted")), 0, segments[-1].last
            )
        else:
            self._write(
                self._overlay(segments[1:]), segments[1].first, segments[-1].last
            )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` as a new version and return the committed snapshot."""
    table = StoredTable(
        df.sparkSession,
        path,
        ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
    )
    table.replace(df)
    return table.read()


def superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List obsolete markers and directories of the table at ``path``, including orphans from interrupted writes.

    Each run cleans up only its own writes, so these accumulate across runs. They can be deleted
    in the returned order, provided no writer is active and no reader is using an older version.
    """
    segments = _list_segments(spark, path)
    if not segments:
        raise FileNotFoundError(f"{path} is not a stored table")
    in_use = {
        name
        for segment in _minimal_segment_cover(segments)
        for name in (f"_commits/{segment.marker}", segment.folder)
    }
    markers = [f"_commits/{segment.marker}" for segment in segments]
    folders = [
        name for name in files.list_names(spark, path) if name.startswith("data-")
    ]
    return [
        f"{path.rstrip('/')}/{name}" for name in markers + folders if name not in in_use
    ]
