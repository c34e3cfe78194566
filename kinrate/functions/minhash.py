"""MinHash signatures and LSH banding (Broder, 1997; Mining of Massive Datasets, chapter 3)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinHash:
    """A deterministic family of hash functions.

    Each function hashes the member ID directly, so signatures computed in different runs or from different
    rows can be compared and merged as long as they share these settings.
    """

    n_hashes: int = 100
    seed: int = 0

    def signature(self, member_column: str) -> Column:
        """Return an aggregate expression for the minimum of each hash function over the group's members."""
        min_exprs = (
            f"min(xxhash64({self.seed:d}L, {k}, `{member_column}`))"
            for k in range(self.n_hashes)
        )
        return F.expr(f"array({', '.join(min_exprs)})")

    def band_size(self, n_bands: int) -> int:
        if n_bands < 1 or self.n_hashes % n_bands:
            raise ValueError(
                f"{self.n_hashes} hashes cannot be cut into {n_bands} equal bands"
            )
        return self.n_hashes // n_bands

    def band_key(self, signature: Column, band_index: Column, n_bands: int) -> Column:
        """Return the signature slice for the given zero-based band index."""
        size = self.band_size(n_bands)
        return F.slice(signature, band_index * size + 1, size)


def merge_signatures(signature_1: Column, signature_2: Column) -> Column:
    """Return the element-wise minimum of two signatures, which is the signature of the sets' union."""
    return F.zip_with(
        signature_1, signature_2, lambda left, right: F.least(left, right)
    )


def estimate_jaccard(signature_1: Column, signature_2: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    matches = F.filter(signature_1, lambda value, index: value == signature_2[index])
    return F.size(matches) / F.size(signature_1)
