"""Sparse rating matrix with ids encoded as integers.

The matrix is oriented for comparing *owners* by the *members* they share: businesses by their
raters, or users by the businesses they rated. Codes are unique and preserve id order, so large
joins shuffle integers and ties can still be broken by id. The exception is the users of a
``HistoryMatrix``, which need no tie-breaking and are encoded in arbitrary order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, has_ids, is_valid_rating
from kinrate.operators.joins import (
    measure_key_skew,
    lookup_join,
    suffix_columns,
    tiled_join,
    wide_join,
)
from kinrate.runtime.scratch import (
    discard,
    materialize,
    materialize_bucketed,
    materialize_observed,
)
from kinrate.runtime.settings import (
    group_limit,
    hot_key_rows,
    shuffle_partition_count,
    partition_count_for_rows,
)
from kinrate.runtime.threads import run_concurrently

CELL_KEY = ("owner", "member")
HISTORY_COLUMNS = ("user_id", "owner", "size", "stars", "mean", "deviation")
OWNER_COLUMN_MAP = {
    "owner": "code",
    "size": "degree",
    "n_ratings": "n_ratings",
    "total": "total",
    "mean": "mean",
}

EXTRA_PAIRS_RATIO = 0.25

# Sum stars as decimals so that a rating equal to its mean has a deviation of exactly zero.
STARS_DECIMAL_TYPE = "decimal(17, 12)"
COUNT_DECIMAL_TYPE = "decimal(15, 0)"


@dataclass(frozen=True)
class Axis:
    """One dimension of the matrix.

    ``table`` has one row per ``id`` with its ``code`` and ``degree`` (cell count). In a rating
    matrix it also has ``n_ratings``, ``total`` and ``mean``, which include repeated ratings.
    ``light_limit`` overrides ``light_degree``, to match aggregates stored under that threshold.
    """

    id_column: str
    table: DataFrame
    max_degree: int
    n_cells: int
    n_ids: int
    light_limit: int | None = None

    @classmethod
    def ordered(cls, id_column: str, ids: DataFrame) -> Axis:
        """Materialize an axis from ``id`` and ``degree`` rows, assigning codes in id order."""
        return cls._coded(id_column, ids.orderBy("id"), None)

    @classmethod
    def bucketed(cls, id_column: str, ids: DataFrame) -> Axis:
        """Materialize an axis from ``id`` and ``degree`` rows, bucketed by id, with codes in arbitrary order."""
        return cls._coded(id_column, ids.repartition("id"), "id")

    @classmethod
    def _coded(cls, id_column: str, ids: DataFrame, bucket_key: str | None) -> Axis:
        return cls.store(
            id_column,
            ids.withColumn("code", F.monotonically_increasing_id()),
            bucket_key,
        )

    @classmethod
    def store(
        cls, id_column: str, encoded_ids: DataFrame, bucket_key: str | None
    ) -> Axis:
        """Materialize an axis from ``id`` and ``degree`` rows that already have a ``code``."""
        table, metrics = materialize_observed(
            encoded_ids,
            bucket_key,
            max_degree=F.max("degree"),
            n_cells=F.sum("degree"),
            n_ids=F.count("*"),
        )
        return cls(
            id_column,
            table,
            metrics["max_degree"] or 0,
            metrics["n_cells"] or 0,
            metrics["n_ids"],
        )

    @cached_property
    def light_degree(self) -> int:
        """The maximum degree of a *light* id, one whose cells are cheap enough to self-join.

        Ids within the group limit are always light. Higher degrees are included bin by bin while they add
        at most ``EXTRA_PAIRS_RATIO`` more pairs in total, so the pair count stays proportional to the cell count.
        """
        if self.light_limit is not None:
            return self.light_limit
        threshold = group_limit(self.table.sparkSession)
        if self.max_degree <= threshold:
            return threshold
        degree = F.col("degree")
        by_bin = self.table.groupBy(
            F.ceil(F.log2(F.greatest(degree / threshold, F.lit(1))))
        )
        # The degree doubles with each bin, so fewer than 64 rows are collected.
        bins = sorted(
            row[1:]
            for row in by_bin.agg(F.max(degree), F.sum(F.pow(degree, 2))).collect()
        )
        budget = (1 + EXTRA_PAIRS_RATIO) * sum(
            n_pairs for bin_max, n_pairs in bins if bin_max <= threshold
        )
        for bin_max, n_pairs in bins:
            budget -= n_pairs
            if budget >= 0:
                threshold = max(threshold, bin_max)
        return threshold

    @property
    def has_heavy(self) -> bool:
        """Whether any id's degree exceeds ``light_degree``."""
        return self.max_degree > self.light_degree

    @property
    def has_hot(self) -> bool:
        """Whether any id has too many cells for a single task."""
        return self.max_degree > hot_key_rows(self.table.sparkSession)

    @cached_property
    def n_light_pairs(self) -> int:
        """The number of cell pairs that share a light id."""
        return self.count_pairs(self.light_degree)

    def count_pairs(self, max_degree: int) -> int:
        """Count the cell pairs that share an id of degree at most ``max_degree``."""
        eligible_ids = self.table.filter(F.col("degree") <= max_degree)
        return (
            eligible_ids.agg(F.expr("sum(degree * (degree - 1) div 2)")).first()[0] or 0
        )

    def attach(
        self, df: DataFrame, may_be_hot: bool = True, **columns: str
    ) -> DataFrame:
        """Left-join axis columns onto ``df`` by id. ``columns`` maps output names to axis columns."""
        aliased_columns = (
            F.col(column).alias(name) for name, column in columns.items()
        )
        lookup_df = self.table.select(
            F.col("id").alias(self.id_column), *aliased_columns
        )
        return lookup_join(df, lookup_df, self.id_column, may_be_hot=may_be_hot)

    def decode(self, df: DataFrame, **code_columns: str) -> DataFrame:
        """Replace code columns with the original ids. ``code_columns`` maps output names to code columns."""
        for name, code_column in code_columns.items():
            ids = self.table.select(
                F.col("code").alias(code_column), F.col("id").alias(name)
            )
            df = lookup_join(df, ids, code_column).drop(code_column)
        return df


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix made up of two axes and their ``cells``.

    Each cell has the ``owner`` and ``member`` codes, the owner's degree (``size``) and the member's
    degree (``reach``). In a rating matrix it also has the latest ``stars``, the owner's ``mean``
    and ``deviation``: stars minus mean, scaled by the owner's rating count. The scale factor cancels
    in a correlation and avoids the rounding error of a division.
    """

    owners: Axis
    members: Axis
    cells: DataFrame

    @property
    def heavy_cells(self) -> DataFrame:
        """The cells of members whose degree exceeds ``light_degree``."""
        return self.cells.filter(F.col("reach") > self.members.light_degree)

    @property
    def among_hot_owners(self) -> Matrix:
        """The matrix filtered to cells with a hot owner and a light member."""
        is_hot = F.col("size") > hot_key_rows(self.cells.sparkSession)
        is_light = F.col("reach") <= self.members.light_degree
        return Matrix(self.owners, self.members, self.cells.filter(is_hot & is_light))

    def by_member(self, condition: Column) -> tuple[DataFrame, str]:
        """Return the cells matching ``condition``, ready for grouping by member, and the grouping column."""
        return self.cells.filter(condition).repartition("member"), "member"

    def locate(self, requests: DataFrame) -> DataFrame:
        """Add the code, degree and mean of each request's owner and member, or nulls for an unknown id."""
        requests = self.owners.attach(
            requests, owner="code", size="degree", owner_mean="mean"
        )
        return self.members.attach(
            requests, member="code", reach="degree", member_mean="mean"
        )


@dataclass(frozen=True)
class HistoryMatrix(Matrix):
    """A rating matrix with businesses as owners, optimized for processing each user's history.

    ``histories`` holds the cells with their ``user_id``. Unless a user is hot, it is bucketed by that id, as
    are the members and the requests materialized by ``place``, so all three can be joined without a shuffle.
    """

    histories: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> HistoryMatrix:
        """Build the matrix from valid ratings, taking each pair's latest ``stars`` by ``seq``."""
        (pairs, owners, cells), user_skew = run_concurrently(
            ratings.sparkSession,
            lambda: _index_owners(ratings, "business_id"),
            lambda: measure_key_skew(ratings.filter(is_valid_rating()), "user_id"),
        )
        if user_skew.is_even:
            matrix = cls._in_one_shuffle(owners, cells)
        else:
            matrix = cls._joined(
                owners,
                Axis.bucketed("user_id", _with_mean(rating_totals(pairs, "user_id"))),
                cells,
            )
        discard(pairs)
        return matrix

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        user_totals: DataFrame,
        business_totals: DataFrame,
        light_limit: int | None = None,
    ) -> HistoryMatrix:
        """Build the matrix from pairs with their latest ``stars`` and the ``rating_totals`` of both axes."""
        owners, members = run_concurrently(
            pairs.sparkSession,
            lambda: Axis.ordered("business_id", _with_mean(business_totals)),
            lambda: replace(
                Axis.bucketed("user_id", _with_mean(user_totals)),
                light_limit=light_limit,
            ),
        )
        return cls._joined(
            owners, members, _with_deviations(owners.attach(pairs, **OWNER_COLUMN_MAP))
        )

    @classmethod
    def _joined(cls, owners: Axis, members: Axis, cells: DataFrame) -> HistoryMatrix:
        histories = _materialize_by_user(
            cells.select(*HISTORY_COLUMNS),
            members,
            members.has_hot,
            member="code",
            reach="degree",
        )
        return cls(owners, members, histories.drop("user_id"), histories)

    @classmethod
    def _in_one_shuffle(cls, owners: Axis, cells: DataFrame) -> HistoryMatrix:
        """Encode and aggregate users in the tasks that write their histories. Assumes ``user_id`` is not skewed."""
        user_window = Window.partitionBy("user_id")
        partitioned = cells.repartition(
            shuffle_partition_count(cells.sparkSession), "user_id"
        ).sortWithinPartitions("user_id")
        with_totals = partitioned.withColumn(
            "slot", F.monotonically_increasing_id()
        ).select(
            *HISTORY_COLUMNS,
            F.min("slot").over(user_window).alias("member"),
            F.count("*").over(user_window).alias("reach"),
            F.sum("pair_count").over(user_window).alias("n_ratings"),
            F.sum("pair_total").over(user_window).alias("total"),
        )
        bucketed = materialize_bucketed(with_totals, "user_id")
        users = bucketed.selectExpr(
            "user_id AS id", "reach AS degree", "n_ratings", "total", "member AS code"
        ).distinct()
        histories = bucketed.drop("n_ratings", "total")
        return cls(
            owners,
            Axis.store("user_id", _with_mean(users), "id"),
            histories.drop("user_id"),
            histories,
        )

    def by_member(self, condition: Column) -> tuple[DataFrame, str]:
        return self.histories.filter(condition), "user_id"

    def place(self, requests: DataFrame, may_be_hot: bool) -> DataFrame:
        """Materialize the same result as ``locate``, bucketed by user unless a requesting user ``may_be_hot``."""
        requests = self.owners.attach(
            requests, owner="code", size="degree", owner_mean="mean"
        )
        return _materialize_by_user(
            requests,
            self.members,
            may_be_hot,
            member="code",
            reach="degree",
            member_mean="mean",
        )


def _materialize_by_user(
    df: DataFrame, users: Axis, may_be_hot: bool, **columns: str
) -> DataFrame:
    if may_be_hot:
        return materialize(users.attach(df, **columns))
    return materialize_bucketed(
        users.attach(df.repartition("user_id"), may_be_hot, **columns), "user_id"
    )


def self_join_on_member(cells: DataFrame, max_degree: int) -> DataFrame:
    """Self-join cells on ``member``, suffixing the other columns with ``_1`` and ``_2``.

    No member may have more than ``max_degree`` cells. If that exceeds the group limit, a tiled join is used.
    """
    join_fn = wide_join if max_degree <= group_limit(cells.sparkSession) else tiled_join
    return join_fn(
        suffix_columns(cells, "_1", "member"),
        suffix_columns(cells, "_2", "member"),
        "member",
    )


def _build_axes(
    pairs: DataFrame, owner_column: str, compute_stats: Callable[[str], DataFrame]
) -> list[Axis]:
    (member_column,) = set(PAIR) - {owner_column}
    builders = (
        partial(Axis.ordered, column, compute_stats(column))
        for column in (owner_column, member_column)
    )
    return run_concurrently(pairs.sparkSession, *builders)


def _compute_degrees(
    pairs: DataFrame, id_column: str, *aggregates: Column
) -> DataFrame:
    return pairs.groupBy(F.col(id_column).alias("id")).agg(
        F.count("*").alias("degree"), *aggregates
    )


def build_link_matrix(ratings: DataFrame, owner_column: str = "business_id") -> Matrix:
    """Build the binary user-business interaction matrix, ignoring rating values."""
    pairs = materialize(ratings.filter(has_ids()).select(*PAIR).distinct())
    owners, members = _build_axes(pairs, owner_column, partial(_compute_degrees, pairs))
    cells = members.attach(
        owners.attach(pairs, owner="code", size="degree"), member="code", reach="degree"
    )
    cells = materialize(cells.drop(*PAIR))
    discard(pairs)
    return Matrix(owners, members, cells)


def aggregate_rating_pairs(
    ratings: DataFrame,
    order_by: str | Column = "seq",
    *aggregates: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each pair's valid ratings into a count, a total and the latest ``stars`` by ``order_by``.

    The columns in ``keep`` must be functionally dependent on the pair.
    """
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*PAIR, *keep)
        .agg(
            F.max_by("stars", order_by).alias("stars"),
            F.count("*").alias("pair_count"),
            F.sum(F.col("stars").cast(STARS_DECIMAL_TYPE)).alias("pair_total"),
            *aggregates,
        )
    )


def rating_totals(pairs: DataFrame, id_column: str) -> DataFrame:
    """Roll up ``aggregate_rating_pairs`` output to the ``degree``, ``n_ratings`` and ``total`` stars per ``id``."""
    return _compute_degrees(
        pairs,
        id_column,
        F.sum("pair_count").alias("n_ratings"),
        F.sum("pair_total").alias("total"),
    )


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean", F.col("total").cast("double") / F.col("n_ratings"))


def _with_deviations(cells: DataFrame) -> DataFrame:
    deviation = F.col("stars").cast(STARS_DECIMAL_TYPE) * F.col("n_ratings").cast(
        COUNT_DECIMAL_TYPE
    ) - F.col("total")
    return cells.withColumn("deviation", deviation.cast("double")).drop(
        "n_ratings", "total"
    )


def _index_owners(
    ratings: DataFrame, owner_column: str
) -> tuple[DataFrame, Axis, DataFrame]:
    """Materialize the ``aggregate_rating_pairs`` output and the owner axis, and return both with the resulting cells.

    The pairs keep the bucketing from their aggregation, with hot owners sharded. Axis rows are replicated per shard.
    """
    (member_column,) = set(PAIR) - {owner_column}
    valid_ratings = ratings.filter(is_valid_rating())
    keys = [owner_column, "shard"]
    skew = measure_key_skew(valid_ratings, owner_column)
    n_partitions = partition_count_for_rows(ratings.sparkSession, skew.n_rows)
    sharded = valid_ratings.withColumn(
        "shard", F.pmod(F.hash(member_column), skew.n_shards)
    ).repartition(n_partitions, *keys)
    pairs = materialize_bucketed(
        aggregate_rating_pairs(sharded, keep=["shard"]), *keys, n_buckets=n_partitions
    )
    owners = Axis.ordered(owner_column, _with_mean(rating_totals(pairs, owner_column)))
    stats = owners.table.selectExpr(
        f"id AS {owner_column}",
        *(f"{column} AS {name}" for name, column in OWNER_COLUMN_MAP.items()),
    )
    replicated_stats = stats.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), skew.n_shards - 1))
    )
    return (
        pairs,
        owners,
        _with_deviations(
            lookup_join(pairs, replicated_stats, keys, may_be_hot=False).drop(*keys)
        ),
    )


def build_rating_matrix(
    ratings: DataFrame, owner_column: str = "business_id"
) -> Matrix:
    """Build the matrix of valid ratings, taking each pair's latest ``stars`` by ``seq``."""
    if owner_column == "business_id":
        return HistoryMatrix.build(ratings)
    pairs, owners, cells = _index_owners(ratings, owner_column)
    members = Axis.ordered(
        "business_id", _with_mean(rating_totals(pairs, "business_id"))
    )
    cells = members.attach(cells, member="code", reach="degree")
    cells = materialize(
        cells.select("owner", "member", "size", "reach", "stars", "mean", "deviation")
    )
    discard(pairs)
    return Matrix(owners, members, cells)
