"""User and business rating biases, fitted jointly by ridge regression.

The biases minimize the squared error of ``mean + user bias + business bias`` with L2 regularization.
Given one side's biases, the other side's have a closed-form solution. Substituting it reduces the
problem to a linear system over one side, which is solved by preconditioned conjugate gradients. Vectors
are DataFrames; each iteration collects only a few dot products to the driver and shuffles no matrix cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import clip_to_scale
from kinrate.models.member_fits import MemberFits
from kinrate.operators.joins import lookup_join
from kinrate.operators.matrix import CELL_KEY, Matrix
from kinrate.runtime.scratch import (
    discard,
    materialize,
    materialize_bucketed,
    materialize_observed,
)

PENALTY = 5.0
TOLERANCE = 1e-8
MAX_STEPS = 1000


@dataclass(frozen=True)
class BiasModel:
    """Baseline predictor: the global ``mean`` of the matrix's current ratings plus per-owner and per-member biases."""

    matrix: Matrix
    mean: float | None
    owner_biases: DataFrame
    member_biases: DataFrame

    @classmethod
    def fit(
        cls, matrix: Matrix, penalty: float = PENALTY, tolerance: float = TOLERANCE
    ) -> BiasModel:
        """Fit the biases, iterating until refitting any single bias would change it by less than ``tolerance`` stars."""
        if penalty <= 0:
            raise ValueError("the penalty must be positive for the biases to be unique")
        mean = matrix.cells.agg(F.avg("stars")).first()[0]
        fits = MemberFits.store(matrix, mean, penalty)
        owner_biases = _solve_owner_biases(fits, tolerance)
        member_biases = materialize(fits.biases(owner_biases, "owner_bias"))
        discard(fits.tiles)
        return cls(
            matrix, mean, owner_biases.select("owner", "owner_bias"), member_biases
        )

    def attach(self, df: DataFrame, **extra_lookups: DataFrame) -> DataFrame:
        """Add the unclipped ``baseline`` to rows keyed by the matrix's codes. Unknown IDs get zero bias.

        Lookup tables passed as ``owner`` or ``member``, with one row per key, add their columns in the same joins.
        """
        for side, bias_df in zip(CELL_KEY, (self.owner_biases, self.member_biases)):
            df = lookup_join(
                df,
                (
                    bias_df.join(extra_lookups[side], side, "left")
                    if side in extra_lookups
                    else bias_df
                ),
                side,
            )
        bias_columns = ("owner_bias", "member_bias")
        biases = (F.coalesce(name, F.lit(0.0)) for name in bias_columns)
        return df.withColumn(
            "baseline", sum(biases, F.lit(self.mean).cast("double"))
        ).drop(*bias_columns)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. It is null only if the matrix is empty."""
        scored = self.attach(self.matrix.locate(requests))
        return scored.select(
            *requests.columns, clip_to_scale(F.col("baseline")).alias("prediction")
        )


def _initial_solver_state(fits: MemberFits) -> DataFrame:
    """Initialize the solver state with zero biases, one row per owner. ``diagonal`` is the preconditioner."""
    state = (
        fits.residuals()
        .withColumn("diagonal", F.col("size") + float(fits.penalty))
        .drop("size")
    )
    return state.withColumns(
        {"bias": F.lit(0.0), "direction": F.col("residual") / F.col("diagonal")}
    )


def _with_matvec_product(state: DataFrame, fits: MemberFits) -> DataFrame:
    """Add ``image``, the system matrix times ``direction``: the diagonal term minus the member bias correction.

    The direction is first cast to single precision to halve its size. No accuracy is lost, because the
    product, step size and next residual are all computed from the rounded direction.
    """
    state = fits.with_absorbed(
        state.withColumn("direction", F.col("direction").cast("float")), "direction"
    )
    return state.withColumn(
        "image", F.col("diagonal") * F.col("direction") - F.col("absorbed")
    ).drop("absorbed")


def _solve_owner_biases(fits: MemberFits, tolerance: float) -> DataFrame:
    """Solve for the owner biases by conjugate gradients.

    Each iteration materializes one table and collects its dot products as observed metrics during the write.
    """
    bias, residual, direction, matvec, diagonal = map(
        F.col, ("bias", "residual", "direction", "image", "diagonal")
    )
    layout_columns = ("owner", "strip", "blocks")
    state = previous_state = materialize_bucketed(
        _initial_solver_state(fits), "strip", n_buckets=fits.n_blocks
    )
    for _ in range(MAX_STEPS):
        materialized_state, metrics = materialize_observed(
            _with_matvec_product(state, fits),
            "strip",
            n_buckets=fits.n_blocks,
            largest_move=F.max(F.abs(residual / diagonal)),
            slope=F.sum(direction * residual),
            curvature=F.sum(direction * matvec),
            residual_norm=F.sum(residual * residual / diagonal),
            image_norm=F.sum(matvec * matvec / diagonal),
            mixed=F.sum(residual * matvec / diagonal),
        )
        discard(previous_state)
        previous_state = materialized_state
        step_size = (
            metrics["slope"] / metrics["curvature"] if metrics["curvature"] else 0.0
        )
        if not step_size or metrics["largest_move"] < tolerance:
            return materialized_state.select(
                *layout_columns, (bias + step_size * direction).alias("owner_bias")
            )
        # Ratio of the next squared residual norm to the current one, expanded to avoid an extra pass over the data.
        beta = (
            1
            + step_size
            * (step_size * metrics["image_norm"] - 2 * metrics["mixed"])
            / metrics["residual_norm"]
        )
        next_residual = residual - step_size * matvec
        state = materialized_state.select(
            *layout_columns,
            "diagonal",
            next_residual.alias("residual"),
            (bias + step_size * direction).alias("bias"),
            (next_residual / diagonal + beta * direction).alias("direction"),
        )
    raise RuntimeError(f"the biases did not settle within {MAX_STEPS} steps")
