"""Locality-sensitive hashing (LSH): sets whose signatures match in an entire band become candidate pairs.

With b bands of r entries, a pair with similarity s is a candidate with probability 1 - (1 - s^r)^b.
The default of 50 bands of 2 misses about one in two million pairs at s = 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.functions.minhash import MinHash, estimate_jaccard
from kinrate.operators.bucket_mates import count_colliding_pairs
from kinrate.operators.joins import lookup_join, suffix_columns, tiled_join, wide_join
from kinrate.operators.set_join import (
    THRESHOLD,
    SimilarityCriteria,
    prefix_candidates,
    verify_candidates,
    verify_and_expand_duplicates,
)
from kinrate.operators.sets import CANDIDATE, LAYOUT, OWNERS, DuplicateGroups, SetFamily
from kinrate.runtime.scratch import materialize, materialize_and_count
from kinrate.runtime.settings import group_limit
from kinrate.runtime.threads import run_concurrently

N_BANDS = 50


def _explode_band_keys(sets: DataFrame, minhash: MinHash, n_bands: int) -> DataFrame:
    """Explode each ``signature`` into one row per ``band`` with its ``band_key``."""
    bands = sets.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
    return bands.withColumn(
        "band_key", minhash.band_key(F.col("signature"), F.col("band"), n_bands)
    ).drop("signature")


def _bucket_ids(minhash: MinHash, n_bands: int) -> Column:
    """Hash each band's index and key into one bucket id per band of ``signature``, to reduce shuffle size."""
    repeated = F.array_repeat("signature", n_bands)
    return F.transform(
        repeated,
        lambda signature, band: F.xxhash64(
            band, minhash.band_key(signature, band, n_bands)
        ),
    )


def _explode_buckets(sets: DataFrame, minhash: MinHash, n_bands: int) -> DataFrame:
    """Explode each ``signature`` into one row per ``bucket``. Bucket ids are materialized for cheap rescans."""
    materialized = materialize(
        sets.withColumn("buckets", _bucket_ids(minhash, n_bands)).drop("signature")
    )
    return materialized.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _colliding_pairs(
    entries: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    collisions = join_fn(
        suffix_columns(entries, "_1", "bucket"),
        suffix_columns(entries, "_2", "bucket"),
        "bucket",
    )
    return collisions.filter(F.col("owner_1") < F.col("owner_2"))


def _generate_candidates(
    entries: DataFrame,
    columns: Sequence[str],
    pair_filter: Column,
    exact_search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the given ``columns`` of the distinct candidate pairs, each of which shares a bucket.

    Buckets within the group limit are self-joined directly. An oversized bucket would produce
    quadratically many pairs, so its owners are passed to ``exact_search`` instead. Pairs from that
    search are dropped unless they share a bucket, so the limit does not change the result.
    """
    limit = group_limit(entries.sparkSession)
    oversized, n_oversized = materialize_and_count(
        entries.groupBy("bucket").count().filter(F.col("count") > limit)
    )
    small_bucket_entries = (
        lookup_join(entries, oversized, "bucket", "left_anti")
        if n_oversized
        else entries
    )
    candidates = (
        _colliding_pairs(small_bucket_entries, wide_join)
        .filter(pair_filter)
        .select(*columns)
    )
    if n_oversized:
        fallback_entries = lookup_join(entries, oversized, "bucket", "left_semi")
        fallback_owners = materialize(
            fallback_entries.groupBy("owner").agg(
                F.collect_list("bucket").alias("buckets")
            )
        )
        fallback_pairs = _with_both_sides(
            exact_search(fallback_owners.select("owner")), fallback_owners
        )
        candidates = candidates.union(
            fallback_pairs.filter(F.arrays_overlap("buckets_1", "buckets_2")).select(
                *columns
            )
        )
    return candidates.distinct()


def _with_both_sides(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    for suffix in ("_1", "_2"):
        pairs = lookup_join(
            pairs, suffix_columns(owners, suffix), f"owner{suffix}", "inner"
        )
    return pairs


def similar_pairs(
    links: DataFrame,
    threshold: float = THRESHOLD,
    minhash: MinHash = MinHash(),
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Return pairs of owners with a Jaccard similarity of at least ``threshold``.

    LSH candidates are verified against the full sets, so there are no false positives and very
    few false negatives. Input and output schemas match ``set_join.exact_pairs``.
    """
    criteria = SimilarityCriteria(threshold)
    family = SetFamily.build(links)
    sets = family.copies.originals.select(*LAYOUT, "parity")
    candidates = _generate_candidates(
        _explode_buckets(family.sign(sets, minhash), minhash, n_bands),
        CANDIDATE,
        criteria.is_possible(),
        lambda owners: prefix_candidates(
            family, sets.join(owners, "owner", "left_semi"), criteria
        ),
    )
    return verify_and_expand_duplicates(family, candidates, criteria)


def estimated_pairs(
    signatures: DataFrame,
    threshold: float = THRESHOLD,
    minhash: MinHash = MinHash(),
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Return pairs of owners whose ``estimate``, the fraction of matching signature entries, is at least ``threshold``.

    Requires only ``owner`` and ``signature``, not the underlying sets.
    """
    fingerprint = F.array(F.xxhash64("signature"), F.xxhash64(F.lit(1), "signature"))
    duplicate_groups = DuplicateGroups.find(
        signatures.select("owner", "signature", fingerprint.alias("fingerprint"))
    )
    deduplicated = duplicate_groups.originals.select("owner", "signature")

    def find_prefix_candidates(owners: DataFrame) -> DataFrame:
        # As sets of (position, value), signatures matching in a fraction t of positions have similarity t / (2 - t).
        entries = deduplicated.join(owners, "owner", "left_semi").select(
            "owner", F.posexplode("signature")
        )
        family = SetFamily.build(
            entries.select("owner", F.xxhash64("pos", "col").alias("member"))
        )
        return prefix_candidates(
            family, family.copies.table, SimilarityCriteria(threshold / (2 - threshold))
        )

    pairs = _generate_candidates(
        _explode_buckets(deduplicated, minhash, n_bands),
        OWNERS,
        F.lit(True),
        find_prefix_candidates,
    )
    estimate = estimate_jaccard(F.col("signature_1"), F.col("signature_2"))
    pairs = _with_both_sides(pairs, deduplicated).withColumn("estimate", estimate)
    return duplicate_groups.expand(
        pairs.filter(F.col("estimate") >= threshold), {"estimate": F.lit(1.0)}
    )


def shared_buckets(
    signatures: DataFrame, minhash: MinHash = MinHash(), n_bands: int = N_BANDS
) -> DataFrame:
    """Return the bucket index (``band``, ``owner``, ``band_key``, ``bucket_size``), excluding singleton buckets."""
    entries = _explode_band_keys(
        signatures.select("owner", "signature"), minhash, n_bands
    )
    bucket_sizes = entries.groupBy("band", "band_key").agg(
        F.count("*").alias("bucket_size")
    )
    shared_entries = lookup_join(
        entries,
        bucket_sizes.filter(F.col("bucket_size") > 1),
        ["band", "band_key"],
        "inner",
    )
    return shared_entries.select("band", "owner", "band_key", "bucket_size")


def candidate_pairs(
    links: DataFrame, minhash: MinHash = MinHash(), n_bands: int = N_BANDS
) -> DataFrame:
    """Return every LSH candidate pair with its number of matching bands (``n_bands``) and exact ``similarity``.

    The result includes all pairs from oversized buckets, so a tiled join is used to handle the skew.
    """
    family = SetFamily.build(links)
    sets = family.sign(family.copies.originals.select(*LAYOUT), minhash)
    entries = materialize(_explode_buckets(sets, minhash, n_bands))
    pairs = (
        _colliding_pairs(entries, tiled_join)
        .groupBy(*CANDIDATE)
        .agg(F.count("*").cast("int").alias("n_bands"))
    )
    return family.copies.expand(
        family.measure(pairs), {"n_bands": F.lit(n_bands), "similarity": F.lit(1.0)}
    )


def compare_band_layouts(
    links: DataFrame,
    band_counts: Sequence[int],
    threshold: float = THRESHOLD,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Compute the candidate count and recall for each number of bands.

    LSH candidate pairs are never shuffled. Those from oversized buckets or duplicate sets are counted, not generated.
    """
    criteria = SimilarityCriteria(threshold)
    family = SetFamily.build(links)
    sets = family.copies.originals.select("owner", "n_copies")
    layouts = (
        F.struct(F.lit(n).alias("n_bands"), _bucket_ids(minhash, n).alias("buckets"))
        for n in band_counts
    )
    bucketed, true_pairs = run_concurrently(
        links.sparkSession,
        lambda: materialize(
            family.sign(sets, minhash).select(
                *sets.columns, F.inline(F.array(*layouts))
            )
        ),
        lambda: verify_candidates(
            family,
            prefix_candidates(family, family.copies.originals, criteria),
            criteria,
        ),
    )
    n_pairs = F.col("n_copies_1") * F.col("n_copies_2")
    zero = F.lit(0)

    true_pairs = _with_both_sides(true_pairs, bucketed).filter(
        F.col("n_bands_1") == F.col("n_bands_2")
    )
    n_found = F.when(F.arrays_overlap("buckets_1", "buckets_2"), n_pairs)
    exploded_band_counts = F.explode(F.lit(list(band_counts)))
    n_duplicate_pairs = F.expr("n_copies * (n_copies - 1) div 2")
    count_columns = ("n_candidates", "n_true", "n_found")
    return (
        count_colliding_pairs(bucketed, "n_bands")
        .select("*", zero, zero)
        .toDF("n_bands", *count_columns)
        .union(true_pairs.select("n_bands_1", zero, n_pairs, n_found))
        .union(
            sets.select(
                exploded_band_counts,
                n_duplicate_pairs,
                n_duplicate_pairs,
                n_duplicate_pairs,
            )
        )
        .union(
            links.sparkSession.range(1).select(exploded_band_counts, zero, zero, zero)
        )
        .groupBy(
            "n_bands",
            (minhash.n_hashes / F.col("n_bands")).cast("int").alias("band_size"),
        )
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("recall", F.try_divide("n_found", "n_true"))
    )
