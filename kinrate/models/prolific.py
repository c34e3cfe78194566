"""Item-based scoring for users with too many requests and ratings to cross join.

Nearly all pairs of a requested business (the *target*) and a rated one (the *neighbor*) have no common raters
except *hubs*: the requester and the few other users who rated many businesses on both sides. Without a common hub,
a pair's weight depends only on the two means, so these weights are aggregated with running totals. With one, it
depends on the hubs' normalized deviations on each side, so businesses are grouped into equivalence classes and only
the classes are joined. The few pairs with a non-hub common rater are then enumerated to correct the sums. The result
matches the full cross join. For top-k scoring, the same statistics prune the neighbors to a small candidate set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.functions.weights import correlation, quantize_score
from kinrate.models.weighting import Weighting
from kinrate.operators.correlation import (
    SUM_COLUMNS,
    aggregate_terms,
    compute_sum_terms,
)
from kinrate.operators.joins import lookup_join, suffix_columns, tiled_join
from kinrate.operators.matrix import CELL_KEY, Matrix
from kinrate.operators.ranking import rank_in_groups, running_totals, top_per_group
from kinrate.operators.sets import OWNERS
from kinrate.runtime.scratch import (
    materialize,
    materialize_and_count,
    materialize_observed,
)

TOTALS = ("n_neighbors", "total_weight", "weighted_stars")
NEIGHBOR = ("neighbor", "member")
TARGET_CLASS = ("member", "mask", "x", "size")
NEIGHBOR_CLASS = ("member", "neighbor_mask", "y", "neighbor_size")
SHARES_A_HUB = "(mask & neighbor_mask) != 0"

# Each hub uses one bit of a 64-bit mask. Raters beyond this per-requester limit are non-hubs, however much they rated.
MAX_HUBS = 63

# Means whose logarithms differ by more than this never produce ratios that are equal to nine decimal places.
DISTINGUISHABLE = 1e-8


def find_heavy_requesters(
    matrix: Matrix, requested_cells: DataFrame
) -> DataFrame | None:
    """Return heavy members whose requested cells times history length exceed the matrix's cell count, or None."""
    if not matrix.members.has_heavy:
        return None
    request_counts = (
        requested_cells.filter(F.col("reach") > matrix.members.light_degree)
        .groupBy("member", "reach")
        .count()
    )
    requesters, n_requesters = materialize_and_count(
        request_counts.filter(F.col("count") > matrix.members.n_cells / F.col("reach"))
    )
    return requesters.select("member") if n_requesters else None


class HeavyRequesters:
    """Scores heavy requesters from their ``targets``, their ``history`` and the ``linked`` pairs between the two.

    Each target has a ``mask`` of the hubs that rated it and their deviations ``x``, normalized by the largest absolute
    deviation, ``scale``. Each neighbor has the same, with ``y``, for the hub ratings that qualify under the weighting.
    A linked pair (a self-pair or one with a non-hub common rater) has an ``actual`` and a hub-only ``assumed`` weight.
    """

    def __init__(
        self,
        matrix: Matrix,
        requested_cells: DataFrame,
        weighting: Weighting,
        light_sums: DataFrame | None,
    ) -> None:
        self.weighting = weighting
        businesses = _union_targets_and_history(matrix, requested_cells)
        ratings = _join_rater_deviations(
            businesses,
            matrix.cells if light_sums is None else matrix.heavy_cells,
            weighting,
        )
        hubs, metrics = materialize_observed(
            _find_hubs(businesses, ratings, matrix.members.n_cells),
            n_hubs=F.max("rank"),
        )
        ratings = lookup_join(ratings, hubs, ["member", "rater"])

        businesses = materialize(
            self._classified(
                businesses, ratings.dropna(subset=["rank"]), metrics["n_hubs"]
            )
        )
        targets = businesses.filter("is_target")
        history = businesses.filter("NOT is_target")
        self.targets = targets.selectExpr(
            *CELL_KEY, "size", "mean owner_mean", "mask", "scale", "hubs x"
        )
        neighbor_exprs = (
            f"{name} neighbor_{name}" for name in ("size", "mean", "mask", "scale")
        )
        self.history = history.selectExpr(
            "member", "owner neighbor", "stars", "hubs y", *neighbor_exprs
        )
        self.linked = materialize(
            self._link(ratings.filter(F.isnull("rank")), light_sums)
        )

    def scores(self) -> DataFrame:
        """Return ``n_neighbors`` and ``score`` for every requested cell that has a neighbor."""
        actual, assumed = (
            _weighted_total_terms(F.col(name), F.lit(1), F.col("stars"))
            for name in ("actual", "assumed")
        )
        partials = [
            self.linked.select(
                *CELL_KEY,
                *(
                    actual_term - assumed_term
                    for actual_term, assumed_term in zip(actual, assumed)
                ),
            ),
            self._by_class(),
        ]
        if self.weighting is not Weighting.JACCARD:
            partials.append(self._by_mean_ratio())
        return (
            reduce(DataFrame.union, (df.toDF(*CELL_KEY, *TOTALS) for df in partials))
            .groupBy(*CELL_KEY)
            .agg(*(F.sum(name).alias(name) for name in TOTALS))
            .filter(F.col("n_neighbors") > 0)
            .select(
                *CELL_KEY,
                "n_neighbors",
                F.try_divide("weighted_stars", "total_weight").alias("score"),
            )
        )

    def contenders(self, k: int) -> DataFrame:
        """Return a superset of each requested cell's top ``k`` neighbors, as ``neighbor``, ``stars`` and ``weight``.

        Candidates come from the linked pairs and from the top of a few ranked lists that cover all other
        neighbors, sorted by descending weight and then by id.
        """
        linked_counts = self.linked.groupBy(*CELL_KEY).agg(
            F.count("*").alias("n_linked")
        )
        # Linked neighbors also appear in the ranked lists under their assumed weight, so fetch that many extra rows.
        targets = self.targets.join(linked_counts, list(CELL_KEY), "left").withColumn(
            "depth", k + F.zeroifnull("n_linked")
        )
        targets = materialize(targets)
        pair_key = [*CELL_KEY, "neighbor"]
        candidates = self._class_heads(targets).select(*pair_key)
        if self.weighting is not Weighting.JACCARD:
            near_ties = tiled_join(
                targets, _find_near_tied_means(self.history), "member"
            )
            candidates = candidates.union(
                self._mean_heads(targets).select(*pair_key)
            ).union(near_ties.select(*pair_key))
        unlinked = self._with_both_sides(
            candidates.distinct().join(self.linked, pair_key, "left_anti")
        )
        weighted = unlinked.select(
            *pair_key, "stars", self._assumed_weight().alias("weight")
        )
        return weighted.union(self.linked.select(*pair_key, "stars", "actual")).dropna(
            subset=["weight"]
        )

    def _classified(
        self, businesses: DataFrame, hub_ratings: DataFrame, n_hubs: int
    ) -> DataFrame:
        """Add ``mask``, ``hubs`` and ``scale``. Values the weighting ignores are zeroed so they do not split classes."""
        is_jaccard = self.weighting is Weighting.JACCARD
        deviation = F.lit(0.0) if is_jaccard else F.col("deviation")
        hub_deviations = [
            F.max(F.when(F.col("rank") == hub + 1, deviation)) for hub in range(n_hubs)
        ]
        scale = F.coalesce(F.nullifzero(F.max(F.abs(deviation))), F.lit(1.0))
        key = [*CELL_KEY, "is_target"]
        classes = hub_ratings.groupBy(*key).agg(
            F.expr("bit_or(shiftleft(1L, rank - 1))").alias("mask"),
            F.array(*(hub_deviation / scale for hub_deviation in hub_deviations)).alias(
                "hubs"
            ),
            scale.alias("scale"),
        )
        classified = businesses.join(classes, key, "left").fillna(0, ["mask", "scale"])
        return classified if is_jaccard else classified.withColumn("size", F.lit(0))

    def _link(self, ratings: DataFrame, light_sums: DataFrame | None) -> DataFrame:
        """Return the pairs with a common rater in ``ratings`` or ``light_sums``, plus each target's self-pair."""
        join_keys = ["member", "rater"]
        target_ratings, neighbor_ratings = (
            suffix_columns(
                ratings.filter(F.col("is_target") == is_target).select(
                    *join_keys, "owner", "deviation"
                ),
                suffix,
                join_keys,
            )
            for is_target, suffix in ((True, "_1"), (False, "_2"))
        )
        terms = compute_sum_terms(
            tiled_join(target_ratings, neighbor_ratings, join_keys),
            "owner_1",
            "member",
            "owner_2",
        )
        terms = terms.union(
            self.targets.select(*CELL_KEY, "owner", *(F.lit(0) for _ in SUM_COLUMNS))
        )
        if light_sums is not None:
            stored_sums = light_sums.select(*OWNERS, *SUM_COLUMNS)
            if self.weighting.is_symmetric:
                stored_sums = stored_sums.union(
                    stored_sums.select(
                        *OWNERS[::-1], "n_common", "sum_xy", "sum_yy", "sum_xx"
                    )
                )
            stored_sums = lookup_join(
                stored_sums.toDF("owner", "neighbor", *SUM_COLUMNS),
                self.targets.select(*CELL_KEY),
                "owner",
                "inner",
            )
            terms = terms.union(stored_sums.select(*CELL_KEY, "neighbor", *SUM_COLUMNS))
        pairs = self._with_both_sides(
            aggregate_terms(terms.toDF(*CELL_KEY, "neighbor", *SUM_COLUMNS))
        )
        scales = map(
            F.expr,
            (
                "1",
                "scale * neighbor_scale",
                "scale * scale",
                "neighbor_scale * neighbor_scale",
            ),
        )
        n_common, *products = (
            F.col(name) + scale * hub_sum
            for name, scale, hub_sum in zip(SUM_COLUMNS, scales, _hub_sums())
        )
        actual = self.weighting.shared_weight(n_common, F.col("correlation"))
        return pairs.withColumn("correlation", correlation(*products, n_common)).select(
            *CELL_KEY,
            "neighbor",
            "stars",
            F.when(F.col("owner") == F.col("neighbor"), 1.0)
            .otherwise(actual)
            .alias("actual"),
            self._assumed_weight().alias("assumed"),
        )

    def _with_both_sides(self, pairs: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(pairs, self.history, NEIGHBOR, "inner"),
            self.targets,
            CELL_KEY,
            "inner",
        )

    def _assumed_weight(self) -> Column:
        """Return a pair's weight assuming that it has no common raters other than hubs."""
        return F.when(F.expr(SHARES_A_HUB), self._hub_weight()).otherwise(
            self.weighting.apart_weight()
        )

    def _hub_weight(self) -> Column:
        sums = F.struct(
            *(value.alias(name) for name, value in zip(SUM_COLUMNS, _hub_sums()))
        )

        def compute_weight(sums: Column) -> Column:
            n_common, *products = (sums[name] for name in SUM_COLUMNS)
            return self.weighting.shared_weight(
                n_common, correlation(*products, n_common)
            )

        # Bind the sums to a lambda argument so they are evaluated once, however often the weight references them.
        return F.transform(F.array(sums), compute_weight)[0]

    def _class_pairs(self, target_classes: DataFrame) -> DataFrame:
        """Return the class pairs that share a hub, with their ``weight``, neighbor count ``n`` and ``total_stars``."""
        neighbors = self.history.filter("neighbor_mask != 0").groupBy(*NEIGHBOR_CLASS)
        neighbor_classes = materialize(
            neighbors.agg(F.count("*").alias("n"), F.sum("stars").alias("total_stars"))
        )
        pairs = tiled_join(
            materialize(target_classes.filter("mask != 0")), neighbor_classes, "member"
        )
        return pairs.filter(SHARES_A_HUB).withColumn("weight", self._hub_weight())

    def _by_class(self) -> DataFrame:
        """Aggregate the totals over the pairs that share a hub."""
        terms = _weighted_total_terms(F.col("weight"), F.col("n"), F.col("total_stars"))
        totals = (
            self._class_pairs(self.targets.select(*TARGET_CLASS).distinct())
            .groupBy(*TARGET_CLASS)
            .agg(*(F.sum(term).alias(name) for name, term in zip(TOTALS, terms)))
        )
        return lookup_join(self.targets, totals, TARGET_CLASS, "inner").select(
            *CELL_KEY, *TOTALS
        )

    def _class_heads(self, targets: DataFrame) -> DataFrame:
        """Return each target's top ``depth`` neighbors among those that share a hub with it.

        Each target class has one ranked list, built from the smallest ids of every neighbor class.
        """
        pairs = self._class_pairs(
            targets.groupBy(*TARGET_CLASS).agg(F.max("depth").alias("depth"))
        )
        pairs = pairs.dropna(subset=["weight"])
        ranked_by_id = rank_in_groups(
            self.history.filter("neighbor_mask != 0"), NEIGHBOR_CLASS, ["neighbor"]
        )
        candidates = lookup_join(
            _explode_ranks(pairs, F.least("depth", "n")),
            ranked_by_id,
            [*NEIGHBOR_CLASS, "rank"],
            "inner",
        )
        scored = materialize(
            candidates.select(
                *TARGET_CLASS,
                "neighbor",
                quantize_score(F.col("weight")).alias("strength"),
            )
        )
        ranked_by_weight = rank_in_groups(
            scored, TARGET_CLASS, [F.desc("strength"), "neighbor"]
        )
        return lookup_join(
            _explode_ranks(targets, F.col("depth")),
            ranked_by_weight,
            [*TARGET_CLASS, "rank"],
            "inner",
        )

    def _without_common_hub(self, neighbors: DataFrame) -> DataFrame:
        """Join each row to every distinct target ``mask`` of its member that is disjoint from its ``neighbor_mask``."""
        masks = materialize(self.targets.select("member", "mask").distinct())
        return tiled_join(neighbors, masks, "member").filter(~F.expr(SHARES_A_HUB))

    def _by_mean_ratio(self) -> DataFrame:
        """Aggregate the totals over the pairs that share no hub.

        A pair's weight is the smaller of its two means divided by the larger, so every target's
        totals can be derived from running totals over the history sorted by mean.
        """
        group_keys = ["member", "mask", "mean"]
        mean = F.col("mean")
        n = F.col("n")
        stars = F.col("stars")
        targets = self.targets.select(
            *CELL_KEY, "mask", F.col("owner_mean").alias("mean")
        )
        by_mean = self.history.groupBy(
            "member", "neighbor_mask", F.col("neighbor_mean").alias("mean")
        )
        sums = materialize(
            by_mean.agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
        )
        neighbors = self._without_common_hub(sums)
        terms = {
            "n": n,
            "below": n * mean,
            "below_stars": stars * mean,
            "above": n / mean,
            "above_stars": stars / mean,
        }
        term_sums = (
            neighbors.select(
                *group_keys, *(term.alias(name) for name, term in terms.items())
            )
            .union(targets.select(*group_keys, *(F.lit(0) for _ in terms)))
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in terms))
        )

        def compute_weighted_total(below: str, above: str) -> Column:
            return (
                F.col(f"{below}_so_far") / mean
                + (F.col(f"{above}_in_all") - F.col(f"{above}_so_far")) * mean
            )

        target_totals = lookup_join(
            targets,
            running_totals(term_sums, group_keys[:-1], ["mean"], list(terms)),
            group_keys,
            "inner",
        )
        return target_totals.select(
            *CELL_KEY,
            "n_in_all",
            compute_weighted_total("below", "above"),
            compute_weighted_total("below_stars", "above_stars"),
        )

    def _mean_heads(self, targets: DataFrame) -> DataFrame:
        """Return the ``depth`` neighbors nearest above and below each target's mean, among those sharing no hub with it."""

        def explode_sort_directions(
            df: DataFrame, mean_column: str, n: int, *columns: str
        ) -> DataFrame:
            exploded = df.withColumn("way", F.explode(F.lit([1, -1])))
            return exploded.select(
                *partition_keys,
                *columns,
                (F.col("way") * F.col(mean_column)).alias("key"),
                F.lit(n).alias("n"),
            )

        partition_keys = ["member", "mask", "way"]
        # Targets do not advance the running count (n = 0) and sort before neighbors with the same mean.
        neighbors = explode_sort_directions(
            self._without_common_hub(self.history.drop("y")),
            "neighbor_mean",
            1,
            "neighbor",
        )
        combined = neighbors.unionByName(
            explode_sort_directions(targets, "owner_mean", 0, "owner", "depth"),
            allowMissingColumns=True,
        )
        ranked = materialize(
            running_totals(
                combined, partition_keys, ["key", "neighbor", "owner"], ["n"]
            )
        )
        last_position = F.least(F.col("n_so_far") + F.col("depth"), "n_in_all")
        candidate_positions = ranked.filter(
            (F.col("n") == 0) & (F.col("n_so_far") < last_position)
        ).select(
            *partition_keys,
            "owner",
            F.explode(F.sequence(F.col("n_so_far") + 1, last_position)).alias(
                "position"
            ),
        )
        neighbor_positions = ranked.filter(F.col("n") == 1).select(
            *partition_keys, "neighbor", F.col("n_so_far").alias("position")
        )
        return lookup_join(
            candidate_positions,
            neighbor_positions,
            [*partition_keys, "position"],
            "inner",
        )


def _union_targets_and_history(matrix: Matrix, requested_cells: DataFrame) -> DataFrame:
    """Union the requesters' targets and rated businesses, flagged by ``is_target``."""
    targets = requested_cells.selectExpr(
        *CELL_KEY, "true is_target", "size", "owner_mean mean", "double(null) stars"
    )
    history = lookup_join(
        matrix.heavy_cells,
        requested_cells.select("member").distinct(),
        "member",
        "left_semi",
    )
    return materialize(
        targets.union(history.selectExpr(*CELL_KEY, "false", "size", "mean", "stars"))
    )


def _join_rater_deviations(
    businesses: DataFrame, cells: DataFrame, weighting: Weighting
) -> DataFrame:
    """Join each target or rated business to every qualifying ``rater`` and their ``deviation``."""
    ratings = cells.selectExpr("member rater", "owner", "stars", "deviation")
    joined = lookup_join(
        ratings, businesses.select(*CELL_KEY, "is_target"), "owner", "inner"
    )
    return materialize(
        joined.filter(F.col("is_target") | weighting.counts(F.col("stars"))).drop(
            "stars"
        )
    )


def _find_hubs(businesses: DataFrame, ratings: DataFrame, n_cells: int) -> DataFrame:
    """Rank each requester's hubs: the requester, then raters who would generate more pairs than the matrix has cells."""
    n_pairs = F.count_if("is_target").cast("double") * F.count_if(~F.col("is_target"))
    raters = (
        ratings.filter("rater != member")
        .groupBy("member", "rater")
        .agg(n_pairs.alias("n_pairs"))
    )
    requesters = businesses.select("member").distinct()
    hubs = raters.filter(F.col("n_pairs") > n_cells).union(
        requesters.selectExpr("member", "member", "double('inf')")
    )
    return top_per_group(hubs, "member", [F.desc("n_pairs"), "rater"], MAX_HUBS).drop(
        "n_pairs"
    )


def _hub_sums() -> list[Column]:
    """Build the ``SUM_COLUMNS`` expressions for ``x`` and ``y`` over a pair's common hubs."""

    def sum_products(product: str) -> Column:
        terms = f"zip_with(x, y, (a, b) -> if(a + b IS NULL, 0D, {product}))"
        return F.expr(
            f"coalesce(aggregate({terms}, 0D, (total, term) -> total + term), 0D)"
        )

    return [
        F.expr("bit_count(mask & neighbor_mask)"),
        *map(sum_products, ("a * b", "a * a", "b * b")),
    ]


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every ``rank`` from 1 to ``max_rank``."""
    return df.withColumn("rank", F.explode(F.sequence(F.lit(1), max_rank)))


def _find_near_tied_means(history: DataFrame) -> DataFrame:
    """Find the rare neighbors whose means differ by so little that their relative rank depends on the target."""
    bucket = F.floor(F.log("neighbor_mean") / DISTINGUISHABLE)
    bucketed = history.select(
        "member",
        "neighbor_mean",
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("step"),
    )
    bucket_flags = bucketed.groupBy("member", "step").agg(
        (F.min("neighbor_mean") < F.max("neighbor_mean")).alias("differs")
    )
    near_ties = lookup_join(
        history.withColumn("step", bucket),
        bucket_flags.filter("differs"),
        ["member", "step"],
        "left_semi",
    )
    return materialize(near_ties.select(*NEIGHBOR))


def _weighted_total_terms(
    weight: Column, n_businesses: Column, total_stars: Column
) -> list[Column]:
    """Return the contribution to ``TOTALS`` of a group of rated businesses with the same weight."""
    terms = (
        F.when(weight.isNotNull(), n_businesses),
        weight * n_businesses,
        weight * total_stars,
    )
    return [F.coalesce(term, F.lit(0)) for term in terms]
