"""Column expressions for similarity weights and prediction blending."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

TREE_WEIGHT = 0.975


def jaccard(n_common: Column, size_1: Column, size_2: Column) -> Column:
    """Compute Jaccard similarity: intersection size divided by union size."""
    return n_common / (size_1 + size_2 - n_common)


def correlation(
    sum_xy: Column, sum_xx: Column, sum_yy: Column, n_terms: Column
) -> Column:
    """Compute the correlation weight from sums over centered ratings, or 1 if either side has zero variance.

    The sign determines neighbor selection, so a numerator within the floating-point error of its
    ``n_terms`` products is treated as exactly zero rather than as a tiny weight. The same tolerance
    is used to detect correlations of exactly +1 and -1.
    """
    denominator = F.sqrt(sum_xx * sum_yy)
    tolerance = denominator * (n_terms + 4) * sys.float_info.epsilon
    return (
        F.when(denominator == 0, 1.0)
        .when(F.abs(sum_xy) <= tolerance, 0.0)
        .when(F.abs(sum_xy) >= denominator - tolerance, F.signum(sum_xy))
        .otherwise(sum_xy / denominator)
    )


def mean_ratio(mean_1: Column, mean_2: Column) -> Column:
    """Return the smaller mean divided by the larger, used to weight two businesses with no common rater."""
    return F.least(mean_1, mean_2) / F.greatest(mean_1, mean_2)


def quantize_score(score: Column) -> Column:
    """Quantize a score to nine decimal places, giving an integer sort key that is insensitive to summation order."""
    return F.floor(score * 1e9 + 0.5)


def blend_scores(
    model_score: Column, cf_score: Column, tree_weight: float = TREE_WEIGHT
) -> Column:
    """Return the weighted mean of both scores, falling back to ``model_score`` when ``cf_score`` is null."""
    return F.coalesce(
        tree_weight * model_score + (1 - tree_weight) * cf_score, model_score
    )
