"""Row numbering, ranking and pagination without moving a whole table or large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrate.operators.joins import as_column_names
from kinrate.runtime.scratch import materialize

PAGE_SIZE = 1000

SortOrder = Sequence[str | Column]


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: str | Column = "seq"
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, using map-side aggregation before the shuffle."""
    keys = as_column_names(key)
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_columns), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at
    most ``k`` rows of a hot group.
    """
    window = Window.partitionBy(*as_column_names(group_by)).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= k
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally, adding the partition id (``_range``) and a row id consecutive within it (``_slot``)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )


def _runs(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sorted_df.groupBy(*keys, "_range").agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_length")
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers and return the result with its row count. ``order_by`` must be unique.

    Only one summary row per partition is collected to the driver.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = {
        row["_range"]: (row["_first"], row["_length"])
        for row in _runs(sorted_df, ()).collect()
    }
    first_ids, counts = zip(
        *(
            partition_stats.get(index, (0, 0))
            for index in range(max(partition_stats, default=0) + 1)
        )
    )
    offsets = (
        f"{base - first_id}L"
        for base, first_id in zip(accumulate(counts, initial=start), first_ids)
    )
    row_number = (
        F.col("_slot") + F.expr(f"array({', '.join(offsets)})")[F.col("_range")]
    )
    return sorted_df.select(*df.columns, row_number.alias(output_column)), sum(counts)


def rank_in_groups(
    df: DataFrame, group_by: str | Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group and the ``group_size``. ``order_by`` must be unique.

    A large group can span multiple range partitions. Window functions run only over a group's
    per-partition counts, at most one row per partition. Group keys must not be null.
    """
    keys = as_column_names(group_by)
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    n_preceding = F.sum("_length").over(group_window.orderBy("_range")) - F.col(
        "_length"
    )
    offsets = _runs(sorted_df, keys).select(
        *keys,
        "_range",
        (n_preceding + 1 - F.col("_first")).alias("_shift"),
        F.sum("_length").over(group_window).alias("group_size"),
    )
    return sorted_df.join(offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias("rank"), "group_size"
    )


def running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum (``<name>_so_far``) and a group total (``<name>_in_all``) for each of ``columns``.

    As in ``rank_in_groups``, a large group is summed per range partition and the partial sums are then combined.
    """
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = Window.partitionBy(*group_by, "_range").orderBy(*order_by)
    offsets = (
        sorted_df.groupBy(*group_by, "_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(
            {
                f"{name}_so_far": F.zeroifnull(F.sum(name).over(preceding_window))
                for name in columns
            }
        )
        .withColumns(
            {f"{name}_in_all": F.sum(name).over(group_window) for name in columns}
        )
        .drop(*columns)
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in columns
    }
    return (
        sorted_df.join(offsets, [*group_by, "_range"])
        .withColumns(running_sums)
        .drop("_range", "_slot")
    )


def paginate(
    df: DataFrame,
    group_by: str,
    order_by: str,
    entry: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Split each group into pages with the group key, a 0-based ``page_no``, sorted ``entries`` and ``group_size``."""
    page_no = F.expr(f"cast((rank - 1) div {page_size:d} as int)")
    ranked_entries = F.sort_array(
        F.collect_list(F.struct("rank", entry.alias("entry")))
    )
    return (
        rank_in_groups(df, group_by, [order_by])
        .groupBy(group_by, page_no.alias("page_no"))
        .agg(
            ranked_entries["entry"].alias("entries"),
            F.max("group_size").alias("group_size"),
        )
    )
