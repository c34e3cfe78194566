"""Exact set similarity self-join with a Jaccard threshold.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with every set sorted rarest member first, two
similar sets must share a member in their prefixes, so only prefix members generate candidate pairs.
A member of nearly every set sorts last and generates no candidates unless a match could depend on it.

Candidate generation uses only integers: surrogate keys for sets and hashes for members. Members with
colliding hashes sort together and all join with each other, which can add a candidate but never drop one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinrate.operators.blocks import block_count
from kinrate.operators.joins import (
    measure_key_skew,
    lookup_join,
    suffix_columns,
    tiled_join,
)
from kinrate.operators.ranking import rank_in_groups
from kinrate.operators.set_blocks import (
    join_entries_on_member,
    rank_within_sets,
    filter_shared_links,
)
from kinrate.operators.sets import LAYOUT, SetFamily, canonical_pair_columns
from kinrate.runtime.scratch import discard, materialize, materialize_observed
from kinrate.runtime.settings import group_limit, hot_key_rows, task_rows

THRESHOLD = 0.5
MEMBERS_PER_PREFIX_MATCH = 8
VALUES_PER_LINK = 8


@dataclass(frozen=True)
class SimilarityCriteria:
    """Minimum Jaccard similarity (``threshold``) and overlap (``min_common``) for a match, both inclusive."""

    threshold: float = THRESHOLD
    min_common: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.min_common < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and min_common must be at least 1"
            )

    def share_of(self, size: Column, fraction: float) -> Column:
        """Return the required overlap for a ``fraction`` of ``size``, at least ``min_common``.

        The product is biased low so that floating-point error never prunes a match.
        """
        return F.greatest(
            F.ceil(size * (fraction * (1 - 1e-12))), F.lit(self.min_common)
        )

    def needed_in_common(self) -> Column:
        """Return the minimum overlap for sets of ``size_1`` and ``size_2`` to match."""
        return self.share_of(
            F.col("size_1") + F.col("size_2"), self.threshold / (1 + self.threshold)
        )

    def is_possible(self) -> Column:
        """Return a predicate that is false only if the sizes and parity bitmaps rule out a match."""
        hamming_distance = F.bit_count(F.col("parity_1").bitwiseXOR(F.col("parity_2")))
        max_overlap = F.least(
            "size_1",
            "size_2",
            (F.col("size_1") + F.col("size_2") - hamming_distance) / 2,
        )
        return max_overlap >= self.needed_in_common()

    def is_met(self) -> Column:
        return (F.col("similarity") >= self.threshold) & (
            F.col("n_common") >= self.min_common
        )


def _rank_links(
    links: DataFrame, sets: DataFrame, has_hot_owners: bool, n_blocks: int | None
) -> tuple[DataFrame, DataFrame]:
    """Rank each set's shared members, adding ``reach``, ``remaining`` and the columns of ``sets``.

    ``remaining`` is the rank by descending frequency (``reach``), an upper bound on a pair's overlap
    from this member onward. Returns the ranked links and the intermediate table they are read from.
    """
    frequency_order = [F.desc("reach"), "member"]
    if n_blocks:
        links = materialized = materialize(filter_shared_links(links, n_blocks))
        ranked = rank_within_sets(
            links.filter("NOT is_hot").drop("is_hot"), sets, n_blocks
        )
    else:
        materialized = materialize(links)
        shared = materialize(
            materialized.groupBy("member")
            .agg(F.count("*").alias("reach"))
            .filter(F.col("reach") > 1)
        )
        links = lookup_join(materialized, shared, "member", "inner")
        rank = F.row_number().over(
            Window.partitionBy("owner").orderBy(*frequency_order)
        )
        ranked = (
            links.filter("NOT is_hot")
            .drop("is_hot")
            .withColumn("remaining", rank)
            .join(sets, "owner")
        )
    if not has_hot_owners:
        return ranked, materialized
    hot_links = rank_in_groups(
        links.filter("is_hot").drop("is_hot"), "owner", frequency_order
    )
    hot_links = hot_links.select(
        "owner", "member", "reach", F.col("rank").alias("remaining")
    )
    hot_sets = sets.filter(F.col("size") > hot_key_rows(sets.sparkSession))
    return (
        ranked.unionByName(lookup_join(hot_links, hot_sets, "owner", "inner")),
        materialized,
    )


def _join_prefix_entries(
    entries: DataFrame, n_blocks: int | None, left_filter: Column
) -> DataFrame:
    """Self-join entries on ``member`` with suffixes ``_1`` and ``_2``, applying ``left_filter`` to the left side."""
    use_blocks = (
        F.col("reach") <= group_limit(entries.sparkSession)
        if n_blocks
        else F.lit(False)
    )
    tiled = entries.filter(~use_blocks).drop("reach")
    pairs = tiled_join(
        suffix_columns(tiled.filter(left_filter), "_1", "member"),
        suffix_columns(tiled, "_2", "member"),
        "member",
    )
    if not n_blocks:
        return pairs
    return pairs.drop("member").unionByName(
        join_entries_on_member(entries.filter(use_blocks), left_filter, n_blocks)
    )


def prefix_candidates(
    family: SetFamily, sets: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Candidates, ``owner_1 < owner_2``, among the given ``sets`` of the family that include every qualifying pair."""
    spark = sets.sparkSession
    sets = sets.select(*LAYOUT, "parity").filter(F.col("size") >= criteria.min_common)
    encoded = sets.withColumn("code", F.monotonically_increasing_id())
    sets, metrics = materialize_observed(
        encoded, most=F.max("size"), n_links=F.sum("size")
    )
    is_hot = (F.col("size") > hot_key_rows(spark)).alias("is_hot")
    links = family.tokens_of(sets).select(
        F.col("code").alias("owner"), is_hot, F.explode("tokens").alias("member")
    )
    has_hot_owners = (metrics["most"] or 0) > hot_key_rows(spark)
    n_links = metrics["n_links"] or 0
    use_blocks = (
        n_links > task_rows(spark) and measure_key_skew(links, "member").is_even
    )
    n_blocks = block_count(spark, VALUES_PER_LINK * n_links) if use_blocks else None
    ranked, materialized = _rank_links(
        links,
        sets.selectExpr("code AS owner", "size", "parity"),
        has_hot_owners,
        n_blocks,
    )

    def in_prefix(fraction: float) -> Column:
        return F.col("remaining") >= _prefix_cutoff(
            criteria.share_of(F.col("size"), fraction)
        )

    prefix_entries = materialize(ranked.filter(in_prefix(criteria.threshold)))
    discard(materialized)
    matches = _join_prefix_entries(
        prefix_entries,
        n_blocks,
        in_prefix(2 * criteria.threshold / (1 + criteria.threshold)),
    )
    first_is_smaller = (F.col("size_1") < F.col("size_2")) | (
        (F.col("size_1") == F.col("size_2")) & (F.col("owner_1") < F.col("owner_2"))
    )
    min_overlap = criteria.needed_in_common()
    positional_filter = F.least("remaining_1", "remaining_2") >= _prefix_cutoff(
        min_overlap
    )
    pairs = (
        matches.filter(first_is_smaller & positional_filter & criteria.is_possible())
        .groupBy(
            F.col("owner_1").alias("code_1"),
            F.col("owner_2").alias("code_2"),
            min_overlap.alias("needed"),
        )
        .count()
        .filter(F.col("count") >= _required_prefix_matches(F.col("needed")))
    )
    for suffix in ("_1", "_2"):
        pairs = lookup_join(
            pairs,
            suffix_columns(sets.select("code", *LAYOUT), suffix),
            f"code{suffix}",
            "inner",
        )
    return pairs.select(*canonical_pair_columns(*LAYOUT))


def _required_prefix_matches(min_overlap: Column) -> Column:
    """Return how many members two prefixes must share, given the sets' minimum overlap.

    Verification cost grows with set size, so requiring more prefix matches for large sets keeps that
    cost proportional to the evidence for the pair (Wang, Li and Feng, 2012).
    """
    return 1 + F.floor(min_overlap / MEMBERS_PER_PREFIX_MATCH)


def _prefix_cutoff(min_overlap: Column) -> Column:
    """Return where the prefix ends: the lowest ``remaining`` at which the last required prefix match can occur."""
    return min_overlap - _required_prefix_matches(min_overlap) + 1


def verify_candidates(
    family: SetFamily, candidates: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Compute exact similarity metrics for distinct candidates and keep those that meet the criteria."""
    return family.measure(candidates).filter(criteria.is_met())


def verify_and_expand_duplicates(
    family: SetFamily, candidates: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Verify candidate pairs of group representatives and expand the matches to all their duplicates."""
    duplicate_metrics = {
        "n_common": F.col("size"),
        "n_union": F.col("size"),
        "similarity": F.lit(1.0),
    }
    eligible_sets = family.copies.table.filter(F.col("size") >= criteria.min_common)
    return replace(family.copies, table=eligible_sets).expand(
        verify_candidates(family, candidates, criteria), duplicate_metrics
    )


def find_pairs_in_family(family: SetFamily, criteria: SimilarityCriteria) -> DataFrame:
    """Find all owner pairs in the family whose sets meet the criteria; see ``exact_pairs``."""
    candidates = materialize(
        prefix_candidates(family, family.copies.originals, criteria)
    )
    return verify_and_expand_duplicates(
        family.narrowed_to(candidates), candidates, criteria
    )


def exact_pairs(
    links: DataFrame, criteria: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Find all owner pairs whose sets meet the similarity criteria.

    ``links`` has the columns ``owner`` and ``member``. The result has ``owner_1 < owner_2``,
    ``n_common``, ``n_union`` and ``similarity``.
    """
    return find_pairs_in_family(SetFamily.build(links), criteria)
