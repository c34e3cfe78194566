"""Near-duplicate detection using SimHash (Charikar 2002) and covering LSH (Pagh 2016).

Two fingerprints share an edge if their Hamming distance is at most ``radius``. For any ``radius`` bit
positions, a covering family contains a mask that excludes them all, so every such pair collides under
at least one mask and there are no false negatives.

Exact duplicates share a fingerprint, which is searched only once. Oversized buckets are split
recursively on their masked-out bits until all are within the size limit. Each bucket emits a spanning
forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.llm.batches import map_texts, text_bytes
from kinrate.operators.graph import connected_components
from kinrate.operators.joins import lookup_join
from kinrate.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_observed,
)

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
BUCKET_KEY = ("mask", "visible_bits")


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash options. ``bucket_limit`` caps the fingerprints a task compares at once and never affects results."""

    shingle_words: int = 3
    radius: int = 2
    bucket_limit: int = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash, made of the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n_shingles
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        .reshape(-1, BITS)
        .sum(0, np.int32)
        for start in range(0, n_shingles, SHINGLE_BATCH_SIZE)
    )
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "little", signed=True
    )


def covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Return masks extending ``parent_mask`` such that any ``radius`` of its unset bits stay unset in some mask.

    Each unset position is assigned a nonzero vector of ``radius + 1`` bits, and each such vector ``v``
    defines a mask of the positions whose inner product with ``v`` is odd. No set of ``radius`` vectors
    spans that space, so some ``v`` is orthogonal to all of them.
    """
    unset_bits = [
        position for position in range(BITS) if not parent_mask >> position & 1
    ]
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    masks = {
        parent_mask % (1 << BITS)
        | sum(
            ((vectors[i % len(vectors)] & v).bit_count() & 1) << position
            for i, position in enumerate(unset_bits)
        )
        for v in vectors
    }
    return sorted(mask - (mask >> (BITS - 1) << BITS) for mask in masks)


def spanning_edges(fingerprints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield ``(member, root)`` edges for a bucket, rooting each connected component at its first fingerprint."""
    while len(fingerprints) > 1:
        root = int(fingerprints[0])
        frontier = fingerprints[:1]
        fingerprints = fingerprints[1:]
        while len(frontier) and len(fingerprints):
            is_neighbor = (
                np.bitwise_count((fingerprints[:, None] ^ frontier).view(np.uint64))
                <= radius
            ).any(axis=1)
            frontier = fingerprints[is_neighbor]
            fingerprints = fingerprints[~is_neighbor]
            yield from zip(frontier.tolist(), repeat(root))


def fingerprint_components(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each ``fingerprint`` that has a neighbor to its ``component``, the minimum fingerprint connected to it.

    Input fingerprints must be distinct.
    """
    radius = settings.radius

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for bucket in batch[0]
                for edge in spanning_edges(bucket.values.to_numpy(), radius)
            }
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T),
                ["member", "root"],
            )

    buckets = (
        _bounded_buckets(fingerprints, settings)
        .groupBy(*BUCKET_KEY)
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
    )
    edges = buckets.select("members").mapInArrow(
        generate_edges, "member long, root long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _bounded_buckets(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign fingerprints to size-limited LSH buckets so that every pair within the radius shares a bucket."""
    # A bucket above this size has more than ``radius`` masked-out bits, so every child mask sets at least one.
    limit = max(settings.bucket_limit, 1 << settings.radius)
    pending, masks, completed = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        {0},
        [],
    )
    while masks:
        child_masks = {mask: covering_masks(settings.radius, mask) for mask in masks}
        mask_lookup = F.map_from_arrays(
            F.lit(list(child_masks)).cast("array<long>"),
            F.lit(list(child_masks.values())).cast("array<array<long>>"),
        )
        entries = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        ).withColumn("visible_bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized_buckets, metrics = materialize_observed(
            entries.groupBy(*BUCKET_KEY).count().filter(F.col("count") > limit),
            masks=F.collect_set("mask"),
        )
        masks = set(metrics["masks"])
        completed.append(
            lookup_join(entries, oversized_buckets, BUCKET_KEY, "left_anti")
            if masks
            else entries
        )
        pending = lookup_join(entries, oversized_buckets, BUCKET_KEY, "left_semi")
    return reduce(DataFrame.union, completed)


def _with_groups(
    docs: DataFrame, row_key: Column, settings: SimHashSettings
) -> DataFrame:
    """Return each row's key as ``identity``, its ``fingerprint``, and its group's minimum key as ``leader``."""
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=settings.shingle_words), "long"
    )
    members = materialize(
        docs.select(row_key.alias("identity"), fingerprint_col.alias("fingerprint"))
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = materialize(
        fingerprint_components(fingerprints, settings).join(fingerprints, "fingerprint")
    )
    matched = lookup_join(
        components,
        components.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    groups = fingerprints.join(
        matched.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return lookup_join(
        members,
        groups.select("fingerprint", F.coalesce("leader", "first").alias("leader")),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle; null or blank text
    has fingerprint zero and is matched like any other. Duplicate rows are preserved. Rows with a null id are
    grouped but never supply the ``component_id``, which is null only if the group has no ids. Texts are
    never truncated. Other columns are ignored, and empty input stays empty.
    """
    groups = materialize_with_cleanup(
        docs.sparkSession, lambda: _with_groups(docs, F.col("doc_id"), settings)
    )
    return groups.select(
        F.col("identity").alias("doc_id"),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by a hash of the text,
    then by a hash of the full row.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_bytes()).alias("digest"),
    )

    def find_canonical_keys() -> DataFrame:
        canonical_rows = _with_groups(docs, row_key, settings).filter(
            F.col("identity") == F.col("leader")
        )
        return canonical_rows.groupBy("identity").agg(F.count("*").alias("n_rows"))

    keys = materialize_with_cleanup(docs.sparkSession, find_canonical_keys)
    deduped = lookup_join(
        docs.select(F.struct("*").alias("row"), row_key.alias("identity")),
        keys,
        "identity",
        "inner",
    )
    if not keys.filter(F.col("n_rows") > 1).isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        resolved_ties = (
            deduped.filter(F.col("n_rows") > 1).groupBy("identity").agg(min_hash_row)
        )
        deduped = (
            deduped.filter(F.col("n_rows") == 1)
            .select("row")
            .union(resolved_ties.select("row"))
        )
    return deduped.select("row.*")
