"""Count owner pairs that share a bucket, without enumerating the pairs in large buckets.

Buckets are ordered by descending size, and each pair is counted in the first bucket it shares. Within a bucket,
an owner is therefore fully described by its list of *earlier* buckets. Owners with the same list form an
equivalence class, and two classes with disjoint lists contribute the product of their sizes.

The k-th bucket can contain 2^k classes, so there may be nearly as many classes as owners, and no known algorithm
counts disjoint lists in substantially subquadratic time. Classes in large buckets are therefore compared as
bitsets, 64 pairs per instruction, in tiles distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.operators.joins import lookup_join, suffix_columns, wide_join
from kinrate.runtime.scratch import materialize, materialize_observed
from kinrate.runtime.settings import compute_bound_partition_count, group_limit

# Tile side length as a multiple of the group limit, and the number of classes per bitset.
TILE_FACTOR = 64
BITSET_LENGTH = 2048


def count_colliding_pairs(owners: DataFrame, label_col: str) -> DataFrame:
    """Return partial ``n_pairs`` counts that sum, per ``label_col``, to the number of owner pairs sharing a bucket.

    ``owners`` must contain the label column, ``owner``, its distinct ``buckets`` and ``n_copies``. Each bucket must
    belong to a single label. A pair is weighted by the product of its owners' ``n_copies``.
    """
    limit = group_limit(owners.sparkSession)
    columns = [label_col, "owner", "n_copies"]
    entries = owners.select(*columns, F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    largest_first = F.sort_array(F.collect_list(F.struct("size", "bucket")), asc=False)
    owner_buckets, metrics = materialize_observed(
        lookup_join(entries, sizes, "bucket", "inner")
        .groupBy(*columns)
        .agg(largest_first.alias("shared")),
        largest=F.max(F.col("shared")[0]["size"]),
    )
    entries = owner_buckets.select(
        "*", F.posexplode("shared").alias("place", "entry")
    ).select(
        *columns,
        "entry.*",
        F.slice("shared.bucket", 1, F.col("place")).alias("earlier"),
    )
    counts = _count_by_self_join(entries.filter(F.col("size") <= limit), label_col)
    if (metrics["largest"] or 0) > limit:
        counts = counts.union(
            _by_class(
                entries.filter(F.col("size") > limit), label_col, TILE_FACTOR * limit
            )
        )
    return counts


def _count_by_self_join(entries: DataFrame, label_col: str) -> DataFrame:
    pairs = wide_join(
        suffix_columns(entries, "_1", "bucket"),
        suffix_columns(entries, "_2", "bucket"),
        "bucket",
    )
    first_collisions = pairs.filter(
        "owner_1 < owner_2 AND NOT arrays_overlap(earlier_1, earlier_2)"
    )
    return first_collisions.selectExpr(
        f"{label_col}_1 AS {label_col}", "n_copies_1 * n_copies_2 AS n_pairs"
    )


def _by_class(entries: DataFrame, label_col: str, tile_size: int) -> DataFrame:
    # Only the class with no earlier buckets is disjoint from itself, so only it contributes within-class pairs.
    copies = F.col("n_copies").cast("decimal(19, 0)")
    n_pairs = ((F.sum(copies) * F.sum(copies) - F.sum(copies * copies)) / 2).cast(
        "long"
    )
    within_class = (
        entries.filter(F.size("earlier") == 0)
        .groupBy(label_col, "bucket")
        .agg(n_pairs.alias("n_pairs"))
    )

    classes = materialize(
        entries.groupBy(label_col, "bucket", "earlier").agg(
            F.sum("n_copies").alias("n")
        )
    )
    block_counts = classes.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_blocks")
    )
    replicated = lookup_join(classes, block_counts, "bucket", "inner").select(
        *classes.columns,
        F.pmod(F.xxhash64("earlier"), "n_blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")
    tile_keys = (label_col, "bucket", "low", "high")
    schema = f"{label_col} {dict(entries.dtypes)[label_col]}, n_pairs long"
    grouped = tiles.repartition(
        compute_bound_partition_count(entries.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return grouped.applyInArrow(_make_tile_counter(label_col), schema).union(
        within_class.drop("bucket")
    )


def _make_tile_counter(label_col: str) -> Callable[[pa.Table], pa.Table]:
    """Build the per-tile pair counter. Closures are pickled by value, so executors do not need the library."""

    def to_bitset(flags: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.pad(flags, (0, -len(flags) % 64)), bitorder="little"
        ).view("<u8")

    def count_disjoint(
        left: np.ndarray,
        left_counts: np.ndarray,
        right: np.ndarray,
        right_counts: np.ndarray,
    ) -> int:
        """Sum the products of counts over disjoint list pairs. Lists are zero-padded rows of IDs, longest first."""
        bucket_ids, inverse = np.unique(right, return_inverse=True)
        posting_index = np.full(max(left.max(), right.max()) + 1, len(bucket_ids))
        posting_index[bucket_ids[bucket_ids > 0]] = np.flatnonzero(bucket_ids > 0)
        postings = np.zeros((len(bucket_ids) + 1, -(-len(right) // 64)), np.uint64)
        positions = np.arange(len(right), dtype=np.uint64)[:, None]
        np.bitwise_or.at(
            postings,
            (inverse.reshape(right.shape), positions >> 6),
            np.uint64(1) << (positions & 63),
        )
        bit_planes = [
            to_bitset(right_counts >> bit & 1)
            for bit in range(int(right_counts.max()).bit_length())
        ]

        total = 0
        for start in range(0, len(left), BITSET_LENGTH):
            lists = left[start : start + BITSET_LENGTH]
            counts = left_counts[start : start + BITSET_LENGTH]
            overlaps = np.zeros((len(lists), postings.shape[1]), np.uint64)
            for column, length in zip(lists.T, np.count_nonzero(lists, axis=0)):
                overlaps[:length] |= postings[posting_index[column[:length]]]
            for bit, bit_plane in enumerate(bit_planes):
                words = np.flatnonzero(bit_plane)
                n_disjoint = np.bitwise_count(
                    ~overlaps[:, words] & bit_plane[words]
                ).sum(axis=1, dtype=np.int64)
                total += int(n_disjoint @ counts) << bit
        return total

    def count_tile(classes: pa.Table) -> pa.Table:
        earlier = classes["earlier"].combine_chunks()
        lengths = earlier.value_lengths().to_numpy()
        lists = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
        bucket_ids = np.unique(earlier.flatten().to_numpy(), return_inverse=True)[1]
        lists[np.arange(lists.shape[1]) < lengths[:, None]] = bucket_ids + 1
        counts = classes["n"].to_numpy()
        longest_first = np.argsort(-lengths)
        blocks = classes["block"].to_numpy()[longest_first]
        low, high = (classes[name][0].as_py() for name in ("low", "high"))
        left = longest_first[blocks == low]
        right = longest_first[blocks == high]
        chunks = (
            right[start : start + BITSET_LENGTH]
            for start in range(0, len(right), BITSET_LENGTH)
        )
        left_lists = lists[left]
        total = sum(
            count_disjoint(left_lists, counts[left], lists[chunk], counts[chunk])
            for chunk in chunks
            if len(left)
        )
        if low == high:
            total = (total - int(counts[lengths == 0].sum()) ** 2) // 2
        return pa.table(
            {
                label_col: classes[label_col][:1],
                "n_pairs": pa.array([total], pa.int64()),
            }
        )

    return count_tile
