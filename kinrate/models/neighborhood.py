"""Neighborhood-based collaborative filtering: a prediction is a weighted mean of neighbor ratings.

A request without neighbors falls back to the business mean, then to the user mean, and is
null if neither has a rating. Predictors return every request row with its original columns, plus
``n_neighbors``, ``basis`` (which rule was applied) and ``prediction``. Each distinct pair is scored
once, so duplicate requests add no scoring cost and get identical predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrate.functions.weights import quantize_score
from kinrate.models.prolific import HeavyRequesters, find_heavy_requesters
from kinrate.models.weighting import Weighting
from kinrate.operators import correlation
from kinrate.operators.history_weights import correlate_with_histories
from kinrate.operators.joins import (
    has_hot_key,
    lookup_join,
    suffix_columns,
    tiled_join,
    triangle_join,
)
from kinrate.operators.matrix import (
    CELL_KEY,
    HistoryMatrix,
    Matrix,
    build_rating_matrix,
)
from kinrate.operators.pairing import decode_pairs
from kinrate.operators.ranking import rank_in_groups, top_per_group
from kinrate.operators.sets import (
    BUSINESS_PAIR,
    OWNERS,
    symmetrize_pairs,
    canonical_pair_columns,
)
from kinrate.runtime.scratch import materialize
from kinrate.runtime.settings import hot_key_rows, slice_count, task_rows
from kinrate.sources.stored import publish


def _weighted_mean(condition: Column | None = None) -> Column:
    weight = (
        F.col("weight") if condition is None else F.when(condition, F.col("weight"))
    )
    return F.sum(weight * F.col("stars")) / F.sum(weight)


def _neighbor_sort_order() -> list[Column]:
    return [quantize_score(F.col("weight")).desc(), F.col("neighbor")]


def _get_requested_cells(encoded_requests: DataFrame) -> DataFrame:
    """Return the distinct requested pairs whose user and business both have ratings."""
    return (
        encoded_requests.dropna(subset=list(CELL_KEY))
        .select("user_id", *CELL_KEY, "size", "reach", "owner_mean")
        .distinct()
    )


def _scores(neighbors: DataFrame) -> DataFrame:
    return neighbors.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_neighbors"), _weighted_mean().alias("score")
    )


def _predict_with_fallback(
    requests: DataFrame, scored: DataFrame, business_mean: str, user_mean: str
) -> DataFrame:
    basis_columns = {
        "neighbors": "score",
        "business_mean": business_mean,
        "user_mean": user_mean,
    }
    basis_labels = (
        F.when(F.col(column).isNotNull(), basis)
        for basis, column in basis_columns.items()
    )
    return scored.select(
        *requests.columns,
        F.coalesce("n_neighbors", F.lit(0)).alias("n_neighbors"),
        F.coalesce(*basis_labels, F.lit("none")).alias("basis"),
        F.coalesce(*basis_columns.values()).alias("prediction"),
    )


@dataclass(frozen=True)
class ItemNeighborhood:
    """Item-based model that weights the user's own ratings by each business's similarity to the requested one.

    Weights are computed on demand, once per business pair. With ``light_sums``, the precomputed sums
    over the light users, the matrix only needs the histories of requesting users and heavy users.
    """

    matrix: HistoryMatrix
    weighting: Weighting = Weighting.CORRELATION
    light_sums: DataFrame | None = None

    @classmethod
    def fit(
        cls, ratings: DataFrame, weighting: Weighting = Weighting.CORRELATION
    ) -> ItemNeighborhood:
        """Index the valid ratings, keeping the one with the highest ``seq`` for each user-business pair."""
        return cls(HistoryMatrix.build(ratings), weighting)

    def for_serving(self) -> ItemNeighborhood:
        """Precompute the pair sums used for the weights, so that repeated small batches only need a lookup."""
        if self.weighting.is_symmetric:
            return replace(self, light_sums=correlation.store_hosted_sums(self.matrix))
        sums = correlation.light_pair_sums(
            self.matrix, _co_rating_condition(self.weighting)
        )
        return replace(self, light_sums=materialize(sums))

    def predict(self, requests: DataFrame, top_k: int | None = None) -> DataFrame:
        """Predict each request from all its neighbors, or only from the ``top_k`` by weight."""
        batch = _RequestBatch(self, requests)
        scores = batch.scores() if top_k is None else _scores(batch.strongest(top_k))
        return _predict_with_fallback(
            requests,
            batch.attach(scores),
            business_mean="owner_mean",
            user_mean="member_mean",
        )

    def predict_at_cutoffs(
        self, requests: DataFrame, cutoffs: Sequence[int]
    ) -> DataFrame:
        """Return one row per request and cutoff ``k``, with its ``prediction`` and whether neighbors were truncated.

        Neighbors are weighted and ranked once for all cutoffs.
        """
        batch = _RequestBatch(self, requests)
        ranked = batch.strongest(max(cutoffs) + 1)
        scores = ranked.groupBy(*CELL_KEY).agg(
            F.max("rank").alias("last_rank"),
            F.array(*(_weighted_mean(F.col("rank") <= k) for k in cutoffs)).alias(
                "scores"
            ),
        )
        return (
            batch.attach(scores)
            .select("*", F.posexplode(F.lit(list(cutoffs))).alias("position", "k"))
            .select(
                *requests.columns,
                "k",
                (F.coalesce("last_rank", F.lit(0)) > F.col("k")).alias("is_cut"),
                F.coalesce(
                    F.col("scores")[F.col("position")], "owner_mean", "member_mean"
                ).alias("prediction"),
            )
        )

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and neighbor: ``neighbor_id``, ``neighbor_rank``, ``weight``, ``neighbor_stars``."""
        batch = _RequestBatch(self, requests)
        neighbors = batch.neighbors(batch.asked)
        encoded_requests = batch.located.select(*requests.columns, *CELL_KEY)
        if batch.has_hot_cell():
            ranked = rank_in_groups(neighbors, CELL_KEY, _neighbor_sort_order())
            explained = tiled_join(
                encoded_requests, suffix_columns(ranked, "_2", CELL_KEY), CELL_KEY
            )
        else:
            # The window and the join use the same key, so they share one shuffle.
            rank = F.row_number().over(
                Window.partitionBy(*CELL_KEY).orderBy(*_neighbor_sort_order())
            )
            explained = encoded_requests.join(
                suffix_columns(neighbors.withColumn("rank", rank), "_2", CELL_KEY),
                list(CELL_KEY),
            )
        return self.matrix.owners.decode(explained, neighbor_id="neighbor_2").select(
            *requests.columns,
            "neighbor_id",
            F.col("rank_2").cast("int").alias("neighbor_rank"),
            F.col("weight_2").alias("weight"),
            F.col("stars_2").alias("neighbor_stars"),
        )

    def weights(self) -> DataFrame:
        """Return ``n_common`` and ``weight`` for every co-rated pair of businesses.

        Symmetric weights appear once, with ``business_id_1 < business_id_2``. Under the one-star rule
        the first business is the requested one and the second its neighbor. The table grows quadratically
        with user history length, which is why prediction does not depend on it. Symmetric weights over light
        users are aggregated and decoded in blocks. Any other large table is computed slice by slice, so that only
        one slice's shuffle files are on disk at a time.
        """
        if self.weighting is Weighting.JACCARD:
            raise ValueError(
                "only correlation weights are exported; see overlap.nearest_neighbors for overlaps"
            )
        owners = self.matrix.owners
        members = self.matrix.members
        if (
            self.weighting.is_symmetric
            and self.light_sums is None
            and not members.has_heavy
        ):
            sums = correlation.hosted_pair_sums(self.matrix)
            weights = sums.select(
                *OWNERS, "n_common", correlation.weight().alias("weight")
            )
            decode_specs = {
                name: (owners, code) for name, code in zip(BUSINESS_PAIR, OWNERS)
            }
            return decode_pairs(weights, members.n_light_pairs, **decode_specs).select(
                *BUSINESS_PAIR, "n_common", "weight"
            )
        sums = correlation.all_pair_sums(
            self.matrix, _co_rating_condition(self.weighting), self.light_sums
        )
        n_rows = members.count_pairs(members.max_degree) + (
            0 if self.light_sums is None else self.light_sums.count()
        )
        n_slices = slice_count(sums.sparkSession, n_rows)
        if n_slices == 1:
            return self._named_weights(sums)
        slices = (
            sums.filter(F.pmod(F.xxhash64("owner_1"), F.lit(n_slices)) == slice_id)
            for slice_id in range(n_slices)
        )
        return reduce(
            DataFrame.union,
            (materialize(self._named_weights(slice_sums)) for slice_sums in slices),
        )

    def _named_weights(self, sums: DataFrame) -> DataFrame:
        weights = sums.withColumn("weight", correlation.weight())
        weights = self.matrix.owners.decode(
            weights, business_id_1="owner_1", business_id_2="owner_2"
        )
        return weights.select(*BUSINESS_PAIR, "n_common", "weight")

    def export_weights(self, path: str) -> DataFrame:
        """Write the ``weights`` to ``path`` and read them back."""
        return publish(self.weights(), path)


def _co_rating_condition(weighting: Weighting) -> Column:
    """Build the filter for co-ratings of two distinct businesses, in one direction only for symmetric weights."""
    first, second = map(F.col, OWNERS)
    is_pair = first < second if weighting.is_symmetric else first != second
    return is_pair & weighting.counts(F.col("stars_2"))


class _RequestBatch:
    """A request batch for an item-based model: all encoded requests (``located``) and their distinct cells (``asked``)."""

    def __init__(self, model: ItemNeighborhood, requests: DataFrame) -> None:
        self.matrix = model.matrix
        self.weighting = model.weighting
        self.light_sums = model.light_sums
        self.has_hot_asker = has_hot_key(requests, "user_id")
        self.located = self.matrix.place(requests, self.has_hot_asker)
        self.asked = _get_requested_cells(self.located)

    def attach(self, scores: DataFrame) -> DataFrame:
        """Left join the requests to ``scores`` on the cell key."""
        # Unknown user ids all have a null code, so substitute a negative hash of the id to avoid null-key skew.
        requests = self.located.withColumn(
            "member", F.coalesce("member", -1 - F.abs(F.hash("user_id").cast("long")))
        )
        return lookup_join(requests, scores, CELL_KEY, may_be_hot=self.has_hot_asker)

    def has_hot_cell(self) -> bool:
        """Return whether any cell's request count times its user's history length exceeds the hot key threshold."""
        cells = (
            self.located.dropna(subset=list(CELL_KEY))
            .groupBy("user_id", "owner")
            .agg(F.sum("reach").alias("n_rows"))
        )
        return not cells.filter(
            F.col("n_rows") > hot_key_rows(cells.sparkSession)
        ).isEmpty()

    def scores(self) -> DataFrame:
        """Return ``n_neighbors`` and ``score`` for every requested cell that has a neighbor."""
        regular_cells, heavy_requesters = self._split()
        scores = _scores(self.neighbors(regular_cells))
        return (
            scores.unionByName(heavy_requesters.scores())
            if heavy_requesters
            else scores
        )

    def strongest(self, k: int) -> DataFrame:
        """Return the top ``k`` neighbors of each requested cell, with their ``rank``."""
        regular_cells, heavy_requesters = self._split()
        candidates = self.neighbors(regular_cells)
        if heavy_requesters:
            candidates = candidates.unionByName(heavy_requesters.contenders(k))
        return top_per_group(candidates, CELL_KEY, _neighbor_sort_order(), k)

    def neighbors(self, requested_cells: DataFrame) -> DataFrame:
        """For each requested cell, return every ``neighbor`` in the user's history with a positive ``weight``."""
        candidates = self._candidates(requested_cells)
        correlated = (
            correlate_with_histories(self.matrix, requested_cells, candidates)
            if self._suits_blocks()
            else None
        )
        if correlated is None:
            sums = correlation.requested_pair_sums(
                self.matrix,
                candidates,
                _co_rating_condition(self.weighting),
                self.light_sums,
            )
            sums = sums.withColumn("correlation", correlation.weight())
            # A pair is a candidate at most once per rater of either business, so only a hot business can skew this join.
            correlated = lookup_join(
                candidates, sums, OWNERS, may_be_hot=self.matrix.owners.has_hot
            )
        pair_weight = self.weighting.weight(
            F.isnotnull("correlation"), F.col("n_common"), F.col("correlation")
        )
        weight = F.when(F.col("neighbor") == F.col("owner"), 1.0).otherwise(pair_weight)
        return correlated.select(
            *CELL_KEY, "neighbor", "stars", weight.alias("weight")
        ).filter(F.col("weight").isNotNull())

    def _suits_blocks(self) -> bool:
        """Return whether to compute in blocks: plain correlations over only light users, too large for one task."""
        members = self.matrix.members
        if (
            self.weighting is not Weighting.CORRELATION
            or self.light_sums is not None
            or self.has_hot_asker
        ):
            return False
        return (
            members.n_cells > task_rows(self.asked.sparkSession)
            and not members.has_heavy
        )

    def _split(self) -> tuple[DataFrame, HeavyRequesters | None]:
        """Split the requested cells into those joined directly to user histories and those of heavy requesters."""
        heavy_requesters = find_heavy_requesters(self.matrix, self.asked)
        if heavy_requesters is None:
            return self.asked, None
        heavy_cells, regular_cells = (
            lookup_join(self.asked, heavy_requesters, "member", how)
            for how in ("left_semi", "left_anti")
        )
        return regular_cells, HeavyRequesters(
            self.matrix, heavy_cells, self.weighting, self.light_sums
        )

    def _candidates(self, requested_cells: DataFrame) -> DataFrame:
        """Join each requested cell to its user's rated businesses, with pair keys matching ``_co_rating_condition``."""
        members = self.matrix.members
        neighbor_exprs = (
            "stars",
            "owner neighbor",
            "size neighbor_size",
            "mean neighbor_mean",
        )
        is_light = F.col("reach") <= members.light_degree
        light_histories = self.matrix.histories.filter(is_light).selectExpr(
            "user_id", *neighbor_exprs
        )
        candidates = lookup_join(
            requested_cells, light_histories, "user_id", "inner", self.has_hot_asker
        )
        if members.has_heavy:
            heavy_histories = self.matrix.heavy_cells.selectExpr(
                "member", *neighbor_exprs
            )
            candidates = candidates.unionByName(
                tiled_join(requested_cells.filter(~is_light), heavy_histories, "member")
            )
        pairs = candidates.selectExpr(
            "*",
            "owner owner_1",
            "size size_1",
            "neighbor owner_2",
            "neighbor_size size_2",
        )
        if self.weighting.is_symmetric:
            return pairs.select(
                *candidates.columns, *canonical_pair_columns("owner", "size")
            )
        return pairs


@dataclass(frozen=True)
class UserNeighborhood:
    """User-based model that predicts from similar users' ratings of the requested business.

    A neighbor is another user who rated the business, shares at least ``min_common`` businesses
    with the requesting user and correlates positively with them.
    """

    matrix: Matrix
    min_common: int = 3

    @classmethod
    def fit(cls, ratings: DataFrame, min_common: int = 3) -> UserNeighborhood:
        return cls(build_rating_matrix(ratings, "user_id"), min_common)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Predict each request by intersecting the user's peers with the business's raters."""
        encoded_requests = materialize(self.matrix.locate(requests))
        requested_cells = _get_requested_cells(encoded_requests).select(
            *CELL_KEY, "reach"
        )
        peers = materialize(self._peers(requested_cells))
        peer_counts = peers.groupBy("owner").agg(F.count("*").alias("n_peers"))
        requested_cells = materialize(
            lookup_join(requested_cells, peer_counts, "owner", "inner")
        )
        raters = self.matrix.cells.select(
            "member", F.col("owner").alias("neighbor"), "stars"
        )
        neighbors = triangle_join(
            requested_cells,
            peers,
            raters,
            CELL_KEY,
            "neighbor",
            F.col("n_peers") <= F.col("reach"),
        )
        scored = lookup_join(encoded_requests, _scores(neighbors), CELL_KEY)
        return _predict_with_fallback(
            requests, scored, business_mean="member_mean", user_mean="owner_mean"
        )

    def _peers(self, requested_cells: DataFrame) -> DataFrame:
        """Return each requesting ``owner`` with every relevant, positively correlated ``neighbor`` and its ``weight``."""
        sums = correlation.overlapping_pair_sums(
            self.matrix, self.min_common, requested_cells
        )
        return symmetrize_pairs(
            sums.select(*OWNERS, correlation.weight().alias("weight")).filter(
                F.col("weight") > 0
            )
        )
