"""Latent factor model trained with alternating least squares (ALS) on the bias model's residuals."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import clip_to_scale
from kinrate.models.biases import BiasModel
from kinrate.operators.matrix import Axis, build_rating_matrix
from kinrate.operators.ranking import number_rows
from kinrate.runtime.scratch import materialize, materialize_and_count
from kinrate.runtime.threads import run_concurrently

# Spark ML's ALS requires 32-bit IDs. Starting at the minimum value allows about four billion of them.
MIN_INT_ID = -(2**31)


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. ``penalty`` is the per-rating L2 regularization; ``n_sweeps`` is the iteration count.

    Each side is partitioned into ``n_blocks`` blocks, which caps parallelism. Every block initializes its own
    random factors, so the block count affects the model just as the seed does and is never derived from the
    data or cluster size. Choose it so that a block's ratings fit in one task.
    """

    rank: int = 8
    penalty: float = 0.3
    n_sweeps: int = 5
    n_blocks: int = 8
    seed: int = 1


@dataclass(frozen=True)
class FactorModel:
    """A bias model plus owner and member latent factors. ``factors`` is empty if the matrix is empty."""

    biases: BiasModel
    factors: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> FactorModel:
        spark = ratings.sparkSession
        matrix = build_rating_matrix(ratings, "business_id")
        bias_model, owner_ids, member_ids = run_concurrently(
            spark,
            partial(BiasModel.fit, matrix),
            partial(_assign_int_ids, matrix.owners, "owner"),
            partial(_assign_int_ids, matrix.members, "member"),
        )
        cells = bias_model.attach(matrix.cells, owner=owner_ids, member=member_ids)
        residuals, n_cells = materialize_and_count(
            cells.select(
                "owner_number",
                "member_number",
                (F.col("stars") - F.col("baseline")).alias("residual"),
            )
        )
        if not n_cells:
            return cls(bias_model, {})
        als_model = ALS(
            userCol="member_number",
            itemCol="owner_number",
            ratingCol="residual",
            rank=settings.rank,
            regParam=settings.penalty,
            maxIter=settings.n_sweeps,
            seed=settings.seed,
            numUserBlocks=settings.n_blocks,
            numItemBlocks=settings.n_blocks,
        ).fit(residuals)
        sides = (
            ("owner", owner_ids, als_model.itemFactors),
            ("member", member_ids, als_model.userFactors),
        )
        return cls(
            bias_model,
            {
                side: _key_factors_by_code(side, id_map, factors)
                for side, id_map, factors in sides
            },
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``warm`` and ``prediction``. Cold-start requests fall back to the business mean, then the user mean."""
        joined = self.biases.attach(self.biases.matrix.locate(requests), **self.factors)
        dot_product = F.lit(0.0)
        if self.factors:
            products = F.zip_with(
                "owner_factors", "member_factors", lambda left, right: left * right
            )
            dot_product = F.aggregate(products, dot_product, lambda acc, x: acc + x)
        is_warm = F.col("owner").isNotNull() & F.col("member").isNotNull()
        prediction = F.coalesce(
            F.when(is_warm, clip_to_scale(F.col("baseline") + dot_product)),
            "owner_mean",
            "member_mean",
        )
        return joined.select(
            *requests.columns, is_warm.alias("warm"), prediction.alias("prediction")
        )


def _assign_int_ids(axis: Axis, side: str) -> DataFrame:
    numbered, _ = number_rows(
        axis.table.select("id", F.col("code").alias(side)),
        ["id"],
        "number",
        start=MIN_INT_ID,
    )
    return numbered.select(side, F.col("number").cast("int").alias(f"{side}_number"))


def _key_factors_by_code(side: str, id_map: DataFrame, factors: DataFrame) -> DataFrame:
    factors = factors.toDF(f"{side}_number", f"{side}_factors")
    return materialize(id_map.join(factors, f"{side}_number").drop(f"{side}_number"))
