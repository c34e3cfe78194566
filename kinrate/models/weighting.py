"""Similarity measures for weighting a business in a user's history against the requested one."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinrate.functions.weights import jaccard, mean_ratio


class Weighting(Enum):
    """Similarity measure between a rated business (the neighbor) and the requested one."""

    CORRELATION = "correlation"
    """Correlation over common raters, falling back to the ratio of the means if there are none."""

    ONE_STAR = "one-star"
    """Legacy variant of ``CORRELATION``: only users who gave the neighbor one star count as common raters."""

    JACCARD = "jaccard"
    """Jaccard similarity: intersection over union of the two sets of raters."""

    @property
    def is_symmetric(self) -> bool:
        return self is not Weighting.ONE_STAR

    def counts(self, neighbor_stars: Column) -> Column:
        """Return whether a user who rated both businesses qualifies as a common rater, given ``neighbor_stars``."""
        return neighbor_stars == 1 if self is Weighting.ONE_STAR else F.lit(True)

    def shared_weight(self, n_common: Column, correlation: Column) -> Column:
        """Return the weight of a pair with common raters, or null if not positive. Reads ``size`` and ``neighbor_size``."""
        if self is Weighting.JACCARD:
            return jaccard(n_common, F.col("size"), F.col("neighbor_size"))
        return F.when(correlation > 0, correlation)

    def apart_weight(self) -> Column:
        """Return the weight of a pair without common raters (null for Jaccard). Reads ``owner_mean`` and ``neighbor_mean``."""
        return (
            F.lit(None)
            if self is Weighting.JACCARD
            else mean_ratio(F.col("owner_mean"), F.col("neighbor_mean"))
        )

    def weight(
        self, has_common: Column, n_common: Column, correlation: Column
    ) -> Column:
        """Return the weight of any pair, or null if not positive."""
        return F.when(has_common, self.shared_weight(n_common, correlation)).otherwise(
            self.apart_weight()
        )
