"""Skew-resistant equi-joins.

No join here forces a broadcast. Spark broadcasts a side only if its size is under the session's
threshold, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.runtime.scratch import materialize_and_count
from kinrate.runtime.settings import (
    compute_bound_partition_count,
    group_limit,
    hot_key_rows,
    shuffle_partition_count,
)
from kinrate.runtime.threads import run_concurrently

SLOTS_PER_PARTITION = 16
SLOTS_PER_SHARD = 4
MAX_SLOTS = 1 << 16


def as_column_names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def suffix_columns(
    df: DataFrame, suffix: str, exclude: str | Sequence[str] = ()
) -> DataFrame:
    """Append a suffix to every column name not in ``exclude``, to disambiguate the sides of a join."""
    return df.toDF(
        *(
            name if name in as_column_names(exclude) else name + suffix
            for name in df.columns
        )
    )


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any value of ``key``, including null, exceeds the hot-key row threshold."""
    return (
        not df.groupBy(key)
        .count()
        .filter(F.col("count") > hot_key_rows(df.sparkSession))
        .isEmpty()
    )


class KeySkew(NamedTuple):
    """Skew statistics for a key column. ``n_shards`` is an expression giving the shard count for each key."""

    n_rows: int
    is_even: bool
    n_shards: Column


def measure_key_skew(df: DataFrame, key: str) -> KeySkew:
    """Detect values of ``key`` that would overload a partition, without shuffling the keys.

    Rows are counted in a bounded number of hash slots. Keys that collide with a hot key get its shard count.
    """
    spark = df.sparkSession
    n_slots = min(SLOTS_PER_PARTITION * shuffle_partition_count(spark), MAX_SLOTS)
    slot = F.pmod(F.xxhash64(key), F.lit(n_slots))
    counts = dict(df.groupBy(slot).count().collect())
    n_rows = sum(counts.values())
    limit = max(hot_key_rows(spark), SLOTS_PER_SHARD * n_rows // n_slots)
    hot_slots_sql = ", ".join(
        f"{slot_id}L, {-(-count // limit)}"
        for slot_id, count in counts.items()
        if count > limit
    )
    if not hot_slots_sql:
        return KeySkew(n_rows, True, F.lit(1))
    return KeySkew(
        n_rows,
        False,
        F.coalesce(F.try_element_at(F.expr(f"map({hot_slots_sql})"), slot), F.lit(1)),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    may_be_hot: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a hot key across tasks only if neither of the join's
    shuffles is shared: not if the lookup table was just aggregated by the key, nor if the next
    step groups by it. Null-safe equality gives the join its own partitioning, so skew handling
    applies anywhere in the plan. Pass ``may_be_hot=False`` when there are no hot keys to get a
    plain join, which reuses the existing bucketing or partitioning of either side.
    """
    key_aliases = {key: f"_lookup_{key}" for key in as_column_names(on)}
    lookup_df = lookup_df.dropna(subset=list(key_aliases)).withColumnsRenamed(
        key_aliases
    )
    equality_op = "<=>" if may_be_hot else "="
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return df.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def flag_presence(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``lookup_df``."""
    existing_keys = (
        lookup_df.select(*as_column_names(on))
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return lookup_join(df, existing_keys, on).fillna(False, [flag_column])


def wide_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner join for keys known to stay within the group limit on both sides.

    The output is far larger than the input, so the partition count is fixed to use the whole
    cluster. Otherwise Spark could coalesce or broadcast based on the input size.
    """
    keys = as_column_names(on)
    n_partitions = compute_bound_partition_count(left.sparkSession)
    return left.repartition(n_partitions, *keys).join(
        right.repartition(n_partitions, *keys).hint("merge"), keys
    )


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner join that uses two-sided salting to handle any number of rows per key.

    A key over the group limit is split into a grid of tiles. Each left row is hashed to one grid
    row and replicated along it, each right row likewise to one grid column, so every pair matches in
    exactly one tile and the tiles are distributed across the cluster. Both inputs are read twice,
    once to size the grids, so they should be cheap to scan and must be deterministic across task retries.
    """
    keys = as_column_names(on)
    limit = group_limit(left.sparkSession)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes, n_skewed_keys = materialize_and_count(
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / limit).alias("_height"),
            F.ceil(F.count_if(~F.col("_left")) / limit).alias("_width"),
        )
        .filter((F.col("_height") > 1) | (F.col("_width") > 1))
    )
    if not n_skewed_keys:
        return wide_join(left, right, keys)
    left = _salt_and_replicate(
        left, grid_sizes, keys, hashed=("_y", "_height"), copied=("_x", "_width")
    )
    right = _salt_and_replicate(
        right, grid_sizes, keys, hashed=("_x", "_width"), copied=("_y", "_height")
    )
    return wide_join(left, right, [*keys, "_y", "_x"]).drop("_y", "_x")


def _salt_and_replicate(
    df: DataFrame,
    grid_sizes: DataFrame,
    keys: list[str],
    hashed: tuple[str, str],
    copied: tuple[str, str],
) -> DataFrame:
    n_salts = F.coalesce(hashed[1], F.lit(1))
    n_replicas = F.coalesce(copied[1], F.lit(1))
    return (
        lookup_join(df.dropna(subset=keys), grid_sizes, keys)
        .filter(n_replicas > 0)
        .select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), n_salts).alias(hashed[0]),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(copied[0]),
        )
    )


def triangle_join(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    shared_key: str,
    left_is_shorter: Column,
) -> DataFrame:
    """Intersect the adjacency lists of each pair, returning one row per common ``shared_key`` value.

    ``left`` holds the values for the pair's key ``on[0]`` and ``right`` those for ``on[1]``. The
    shorter list is scanned and the longer one only probed, so the cost per pair depends only on
    the length of the shorter list.
    """
    left_key, right_key = on
    left_candidates, right_candidates = run_concurrently(
        pairs.sparkSession,
        lambda: tiled_join(pairs.filter(left_is_shorter), left, left_key),
        lambda: tiled_join(pairs.filter(~left_is_shorter), right, right_key),
    )
    return lookup_join(
        left_candidates, right, [right_key, shared_key], "inner"
    ).unionByName(lookup_join(right_candidates, left, [left_key, shared_key], "inner"))
