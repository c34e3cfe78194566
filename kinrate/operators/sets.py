"""Sharded storage and exact comparison for a family of sets, such as each business's raters.

An *owner* (a business) has a set of *members* (its raters). Sets are sharded into arrays of bounded
length, so no single row or task has to hold a large set. Identical sets are deduplicated before
comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kinrate.functions.minhash import MinHash
from kinrate.functions.validity import has_ids
from kinrate.operators.joins import lookup_join, suffix_columns, tiled_join
from kinrate.runtime.scratch import (
    materialize,
    materialize_bucketed,
    materialize_observed,
)
from kinrate.runtime.settings import group_limit, shard_size

OWNERS = ("owner_1", "owner_2")
LAYOUT = ("owner", "size", "n_shards")
SHARD = ("owner", "n_shards", "shard")
CANDIDATE = tuple(name + suffix for suffix in ("_1", "_2") for name in LAYOUT)
BUSINESS_PAIR = ("business_id_1", "business_id_2")


def to_audience_links(ratings: DataFrame) -> DataFrame:
    """Return links from each business (``owner``) to its raters (``member``), keeping duplicates."""
    return ratings.filter(has_ids()).select(
        F.col("business_id").alias("owner"), F.col("user_id").alias("member")
    )


def histories(ratings: DataFrame) -> DataFrame:
    """Return links from each user (``owner``) to the businesses they rated (``member``), keeping duplicates."""
    return ratings.filter(has_ids()).select(
        F.col("user_id").alias("owner"), F.col("business_id").alias("member")
    )


def as_business_pairs(pairs: DataFrame, *metrics: str) -> DataFrame:
    """Rename the owner columns to business ids and keep the given metric columns."""
    return pairs.select(*OWNERS, *metrics).toDF(*BUSINESS_PAIR, *metrics)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``owner`` and ``neighbor``, keeping its other columns."""
    directions = (
        F.struct(F.col(src).alias("owner"), F.col(dst).alias("neighbor"))
        for src, dst in (OWNERS, OWNERS[::-1])
    )
    return pairs.select(
        F.inline(F.array(*directions)),
        *(name for name in pairs.columns if name not in OWNERS),
    )


def canonical_pair_columns(*names: str) -> list[Column]:
    """Return the named columns for both sides of a pair, swapped as needed so that ``owner_1 <= owner_2``."""
    is_ordered = F.col("owner_1") <= F.col("owner_2")
    return [
        F.when(is_ordered, F.col(name + suffix))
        .otherwise(F.col(name + other_suffix))
        .alias(name + suffix)
        for suffix, other_suffix in (("_1", "_2"), ("_2", "_1"))
        for name in names
    ]


def shard_sets(links: DataFrame) -> DataFrame:
    """Group links into rows of ``owner``, ``n_shards``, ``shard`` and distinct ``members``.

    Most sets fit in one shard. Large sets are hash-partitioned by member. The shard count is a power
    of two, so each shard aligns with exactly one shard of any smaller set.
    """
    return _group_by_shard(links).agg(F.collect_set("member").alias("members"))


def _group_by_shard(links: DataFrame) -> GroupedData:
    target_size = shard_size(links.sparkSession)
    large_sets = materialize(
        links.groupBy("owner")
        .count()
        .filter(F.col("count") > target_size)
        .select(
            "owner",
            F.pow(2, F.ceil(F.log2(F.col("count") / target_size)))
            .cast("int")
            .alias("n_shards"),
        )
    )
    n_shards = F.coalesce("n_shards", F.lit(1))
    shard = F.pmod(F.hash("member"), n_shards)
    return lookup_join(links, large_sets, "owner").groupBy(
        "owner", n_shards.alias("n_shards"), shard.alias("shard")
    )


def _explode_shards(sets: DataFrame) -> DataFrame:
    return sets.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )


def _hash_members(shards: DataFrame, keep: Sequence[str]) -> DataFrame:
    return shards.select(*keep, F.explode("members").alias("member")).withColumn(
        "digest", F.xxhash64("member")
    )


def _compute_signatures(
    shards: DataFrame, keep: Sequence[str], minhash: MinHash, *aggregates: Column
) -> DataFrame:
    return (
        _hash_members(shards, keep)
        .groupBy(*keep)
        .agg(*aggregates, minhash.signature("digest").alias("signature"))
    )


def signatures(links: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Compute the exact set ``size`` and MinHash ``signature`` for each ``owner``.

    The narrow link rows are shuffled first, so a wide partial signature is shuffled once per shard
    rather than once per input task that contains the owner.
    """
    return _compute_signatures(
        shard_sets(links), ["owner"], minhash, F.count("*").alias("size")
    )


def token(name: Column | str) -> Column:
    """Hash an id to a 64-bit token, for steps where a collision can only add candidates."""
    return F.xxhash64(name)


def parity() -> Column:
    """Aggregate distinct ``member`` rows into a 64-bit parity bitmap in which each member flips one bit."""
    return F.expr("bit_xor(shiftleft(1L, cast(xxhash64(member) & 63 as int)))").alias(
        "parity"
    )


def fingerprint() -> Column:
    """Aggregate distinct ``member`` rows into a count and an order-independent 128-bit digest."""
    digests = (F.bit_xor(F.xxhash64(F.lit(salt), "member")) for salt in (1, 2))
    return F.array(F.count("*"), *digests).alias("fingerprint")


@dataclass(frozen=True)
class DuplicateGroups:
    """Owners grouped by fingerprint, with the minimum owner id as each group's representative.

    ``table`` has one row per owner, with its representative (``original``) and group size (``n_copies``).
    """

    table: DataFrame
    most_copies: int

    @classmethod
    def find(cls, owners: DataFrame) -> DuplicateGroups:
        """Find duplicate groups among rows with ``owner`` and ``fingerprint`` columns."""
        groups = owners.groupBy("fingerprint").agg(
            F.min("owner").alias("original"), F.count("*").alias("n_copies")
        )
        annotated = lookup_join(
            owners, groups.filter(F.col("n_copies") > 1), "fingerprint"
        ).withColumns(
            {
                "original": F.coalesce("original", "owner"),
                "n_copies": F.coalesce("n_copies", F.lit(1)),
            }
        )
        table, metrics = materialize_observed(
            annotated.drop("fingerprint"), most_copies=F.max("n_copies")
        )
        return cls(table, metrics["most_copies"] or 0)

    @property
    def originals(self) -> DataFrame:
        return self.table.filter(F.col("owner") == F.col("original"))

    def expand(
        self, pairs: DataFrame, duplicate_metrics: dict[str, Column]
    ) -> DataFrame:
        """Turn pairs of originals into pairs of all their copies, with ``owner_1 < owner_2``.

        ``between_copies`` names the measures to carry over, with their value for two copies of
        one original.
        """
        within_groups = self.originals.filter(F.col("n_copies") > 1).select(
            *(F.col("owner").alias(name) for name in OWNERS),
            *(value.alias(name) for name, value in duplicate_metrics.items()),
        )
        pairs = pairs.select(*OWNERS, *duplicate_metrics).unionByName(within_groups)
        fits_group_limit = self.most_copies**2 <= group_limit(pairs.sparkSession)
        for owner_column, copy_column in zip(OWNERS, ("copy_1", "copy_2")):
            duplicates = self.table.select(
                F.col("original").alias(owner_column), F.col("owner").alias(copy_column)
            )
            if fits_group_limit:
                pairs = lookup_join(pairs, duplicates, owner_column, "inner")
            else:
                pairs = tiled_join(materialize(pairs), duplicates, owner_column)
        return pairs.filter(
            (F.col("owner_1") != F.col("owner_2")) | (F.col("copy_1") < F.col("copy_2"))
        ).select(
            F.least("copy_1", "copy_2").alias("owner_1"),
            F.greatest("copy_1", "copy_2").alias("owner_2"),
            *duplicate_metrics,
        )


@dataclass(frozen=True)
class SetFamily:
    """The sets of a link table, stored as ``shards`` plus one fixed-size summary row per set in ``copies``.

    The summary has the set's ``size``, ``n_shards`` and ``parity``. Each member flips one parity bit, so
    the Hamming distance of two parities is a lower bound on the size of the sets' symmetric difference.
    Shards are bucketed by their grouping key, so selecting a subset does not shuffle them.
    """

    shards: DataFrame
    copies: DuplicateGroups

    @classmethod
    def build(cls, links: DataFrame) -> SetFamily:
        """Shard the links in a single shuffle and summarize the sets."""
        return cls._summarized(materialize_bucketed(shard_sets(links), *SHARD))

    @classmethod
    def merge(
        cls, links: DataFrame, new_links: DataFrame
    ) -> tuple[SetFamily, DataFrame]:
        """Return the family of both link tables and, from the same shuffle, the distinct links only in ``new_links``."""
        all_links = links.withColumn("is_more", F.lit(False)).unionByName(
            new_links.withColumn("is_more", F.lit(True))
        )
        old, new = (
            F.collect_set(F.when(F.col("is_more") == is_new, F.col("member")))
            for is_new in (False, True)
        )
        grouped = _group_by_shard(all_links).agg(
            old.alias("old"), F.array_except(new, old).alias("added")
        )
        materialized = materialize_bucketed(grouped, *SHARD)
        family = cls._summarized(
            materialized.select(*SHARD, F.concat("old", "added").alias("members"))
        )
        return family, materialized.select("owner", F.explode("added").alias("member"))

    @classmethod
    def _summarized(cls, shards: DataFrame) -> SetFamily:
        sets = _hash_members(shards, ["owner", "n_shards"]).groupBy("owner", "n_shards")
        return cls(
            shards,
            DuplicateGroups.find(
                sets.agg(F.count("*").alias("size"), parity(), fingerprint())
            ),
        )

    def links_of(self, owners: DataFrame) -> DataFrame:
        """Explode ``owners`` into one row per distinct ``member`` of each set."""
        return self._shards_of(owners).select(
            *owners.columns, F.explode("members").alias("member")
        )

    def tokens_of(self, owners: DataFrame) -> DataFrame:
        """Expand rows with the ``LAYOUT`` columns into one row per shard, adding member hashes as ``tokens``."""
        joined = lookup_join(
            self.shards,
            _explode_shards(owners).hint("shuffle_hash"),
            SHARD,
            "inner",
            may_be_hot=False,
        )
        return joined.select(
            *owners.columns, F.transform("members", token).alias("tokens")
        )

    def sign(self, owners: DataFrame, minhash: MinHash) -> DataFrame:
        """Add each set's MinHash ``signature`` to ``owners``."""
        return _compute_signatures(self._shards_of(owners), owners.columns, minhash)

    def _shards_of(self, owners: DataFrame) -> DataFrame:
        return lookup_join(
            self.shards.select("owner", "members"), owners, "owner", "inner"
        )

    def as_candidates(self, pairs: DataFrame) -> DataFrame:
        """Convert owner pairs to ``CANDIDATE`` rows, dropping pairs with an owner that is not in the family."""
        for suffix in ("_1", "_2"):
            pairs = lookup_join(
                pairs,
                suffix_columns(self.copies.table.select(*LAYOUT), suffix),
                f"owner{suffix}",
                "inner",
            )
        return pairs

    def narrowed_to(self, candidates: DataFrame) -> SetFamily:
        """Prune the family to the shards needed to ``measure`` these candidates."""
        sides = (
            F.struct(*(F.col(name + suffix).alias(name) for name in SHARD[:2]))
            for suffix in ("_1", "_2")
        )
        shard_keys = _explode_shards(
            candidates.select(F.inline(F.array(*sides))).distinct()
        ).hint("shuffle_hash")
        return SetFamily(
            lookup_join(self.shards, shard_keys, SHARD, "left_semi", may_be_hot=False),
            self.copies,
        )

    def measure(self, candidates: DataFrame) -> DataFrame:
        """Compute the exact ``n_common``, ``n_union`` and ``similarity`` for distinct ``CANDIDATE`` rows.

        Candidates already include set sizes and shard counts, so only the members are joined. Large sets
        are intersected shard by shard, spreading the work across tasks. Additional columns pass through.
        """
        max_shard = F.greatest("n_shards_1", "n_shards_2") - 1
        shard_pairs = candidates.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), max_shard))
        )
        for suffix in ("_1", "_2"):
            shard_pairs = lookup_join(
                shard_pairs.withColumn(
                    f"shard{suffix}", F.col("piece") % F.col(f"n_shards{suffix}")
                ),
                suffix_columns(self.shards.select("owner", "shard", "members"), suffix),
                [f"owner{suffix}", f"shard{suffix}"],
            )
        shard_overlap = F.coalesce(
            F.array_size(F.array_intersect("members_1", "members_2")), F.lit(0)
        )
        n_union = F.col("size_1") + F.col("size_2") - F.col("n_common")
        passthrough = [*OWNERS, *candidates.drop(*CANDIDATE).columns]
        return (
            shard_pairs.groupBy(*candidates.columns)
            .agg(F.sum(shard_overlap).alias("n_common"))
            .select(
                *passthrough,
                "n_common",
                n_union.alias("n_union"),
                (F.col("n_common") / n_union).alias("similarity"),
            )
        )
