"""Tuning settings read from the session config. They affect how work is partitioned, never the results."""

from __future__ import annotations

from pyspark.sql import SparkSession

GROUP_LIMIT = "spark.kinrate.groupLimit"
SHARD_SIZE = "spark.kinrate.shardSize"
HOT_KEY_ROWS = "spark.kinrate.hotKeyRows"
TASK_ROWS = "spark.kinrate.taskRows"
SLICE_ROWS = "spark.kinrate.sliceRows"

MAX_SLICES = 16


def group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key for generating pairs in one task. Larger groups use a different strategy."""
    return int(spark.conf.get(GROUP_LIMIT, "512"))


def shard_size(spark: SparkSession) -> int:
    """Return the maximum number of set members stored in one array. Larger sets are sharded."""
    return int(spark.conf.get(SHARD_SIZE, "4096"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. A key with more is a hot key and must be split."""
    return int(spark.conf.get(HOT_KEY_ROWS, "250000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target rows per task for steps that hold their rows in memory."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def chunk_count(n_rows: int, rows_per_chunk: int) -> int:
    """Return the number of chunks needed for ``n_rows``, rounded up to a power of two."""
    return 1 << (max(n_rows - 1, 0) // rows_per_chunk).bit_length()


def slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of sequential slices in which a multi-shuffle pipeline should process ``n_rows``."""
    return min(
        chunk_count(n_rows, int(spark.conf.get(SLICE_ROWS, "60000000"))), MAX_SLICES
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a step that is compute-intensive relative to its input size."""
    keys = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(key, None) or 0) for key in keys),
    )


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count needed to aggregate ``n_rows`` in memory without spilling."""
    return max(compute_bound_partition_count(spark), -(-n_rows // task_rows(spark)))
