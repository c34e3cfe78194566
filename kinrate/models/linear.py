"""Ordinary least squares regression on the profile features, used as a baseline for the tree models."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import clip_to_scale
from kinrate.models.features import FEATURES

# Singular values of the feature correlation matrix below this relative cutoff indicate collinearity.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts ``mean_stars`` plus a weighted sum of features centered on their training means."""

    mean_stars: float | None
    means: tuple[float, ...] = ()
    slopes: tuple[float, ...] = ()

    @classmethod
    def fit(cls, training_df: DataFrame) -> LinearModel:
        """Compute the covariance matrix of the training data in one pass and solve the normal equations.

        Constant or collinear features are handled by choosing the minimum-norm solution.
        """
        columns = [*FEATURES, "stars"]
        means, covariances = training_df.agg(
            F.array(*(F.avg(name) for name in columns)),
            F.array(
                *(
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(columns, 2)
                )
            ),
        ).first()
        if means[-1] is None:
            return cls(None)
        cov_matrix = np.zeros((len(columns), len(columns)))
        cov_matrix[np.triu_indices(len(columns))] = covariances
        cov_matrix += np.triu(cov_matrix, 1).T
        stddevs = np.sqrt(cov_matrix.diagonal()[:-1])
        stddevs[stddevs == 0] = 1
        corr_matrix = cov_matrix[:-1, :-1] / np.outer(stddevs, stddevs)
        slopes = (
            np.linalg.lstsq(
                corr_matrix, cov_matrix[:-1, -1] / stddevs, rcond=COLLINEARITY_TOLERANCE
            )[0]
            / stddevs
        )
        return cls(means[-1], tuple(means[:-1]), tuple(slopes.tolist()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Rows with null features get the mean training rating."""
        intercept = F.lit(self.mean_stars).cast("double")
        terms = (
            slope * (F.col(name) - mean)
            for name, mean, slope in zip(FEATURES, self.means, self.slopes)
        )
        return df.withColumn(
            "prediction", clip_to_scale(F.coalesce(sum(terms, intercept), intercept))
        )
