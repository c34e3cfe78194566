"""Incrementally maintain stored pairs of similar businesses, with the same result as a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.operators.joins import (
    flag_presence,
    lookup_join,
    suffix_columns,
    tiled_join,
)
from kinrate.operators.set_join import (
    THRESHOLD,
    SimilarityCriteria,
    find_pairs_in_family,
)
from kinrate.operators.sets import (
    BUSINESS_PAIR,
    OWNERS,
    SetFamily,
    as_business_pairs,
    to_audience_links,
    symmetrize_pairs,
    parity,
    token,
)
from kinrate.runtime.scratch import materialize, materialize_and_count
from kinrate.runtime.settings import group_limit
from kinrate.runtime.threads import run_concurrently
from kinrate.sources.stored import StoredTable

LINK = ("owner", "member")
ENDS = ("owner", "neighbor")
LINKS_SCHEMA = "owner string, member string"
SIZES_SCHEMA = "owner string, size bigint, parity bigint"
NEIGHBORS_SCHEMA = "owner string, neighbor string, similarity double"

# Key lookups are cheaper than a full merge only if the batch is small, in absolute terms or relative to the stored links.
SHORT_BATCH = 1000
LINKS_PER_LOOKUP = 32


class SimilarPairStore:
    """Store business pairs whose similarity is at or above a threshold.

    ``neighbors`` holds each pair in both directions, and ``links`` holds the business-rater links. Pairs are
    committed before links, so a job that fails between the two commits detects the same new links on retry and
    completes the same update.

    ``links`` is partitioned by rater. ``raters`` is a copy partitioned by business, and ``sizes`` holds each
    business's set size and parity. Both are derived from ``links`` and record the version of it they reflect.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = THRESHOLD
    ) -> None:
        self.spark = spark
        self.likeness = SimilarityCriteria(threshold)
        self.links = StoredTable(
            spark, f"{path}/links", LINKS_SCHEMA, spread_by="member"
        )
        self.raters = StoredTable(
            spark, f"{path}/raters", LINKS_SCHEMA, spread_by="owner"
        )
        self.sizes = StoredTable(
            spark, f"{path}/sizes", SIZES_SCHEMA, ["owner"], spread_by="owner"
        )
        self.neighbors = StoredTable(
            spark, f"{path}/neighbors", NEIGHBORS_SCHEMA, ENDS, spread_by="owner"
        )

    def pairs(self) -> DataFrame:
        """Return each pair once, with ``business_id_1 < business_id_2`` and its ``similarity``."""
        return (
            self.neighbors.read()
            .filter("owner < neighbor")
            .toDF(*BUSINESS_PAIR, "similarity")
        )

    def rebuild(self, ratings: DataFrame, version: int | None = None) -> None:
        """Rebuild the store from the full rating history."""
        family = SetFamily.build(to_audience_links(ratings))
        self.neighbors.replace(
            symmetrize_pairs(find_pairs_in_family(family, self.likeness)), version
        )
        n_links = family.copies.table.agg(F.sum("size")).first()[0] or 0
        stored_version = self.links.version()
        self.links.replace(
            family.shards.select("owner", F.explode("members").alias("member")),
            version,
            n_links,
        )
        # The write is skipped if the version is already committed, in which case this family may not match the links.
        if self.links.version() > stored_version:
            self.sizes.replace(family.copies.table, self.links.version())
        self._follow_links()

    def add(self, ratings: DataFrame, version: int | None = None) -> None:
        """Ingest a batch of ratings, and insert, update or delete the affected pairs."""
        self._add(ratings, version)

    def refresh(self, ratings: DataFrame) -> DataFrame:
        """Ingest the ratings and report every pair that meets the threshold before or after the update.

        The report includes ``old_similarity`` and ``new_similarity``, even when one is below the
        threshold, and the ``outcome``: ``added``, ``removed`` or ``kept``.
        """
        old_pairs = self.pairs().toDF(*OWNERS, "old_similarity")
        update_result = self._add(ratings)
        all_pairs = materialize(
            old_pairs.join(
                self.pairs().toDF(*OWNERS, "new_similarity"), list(OWNERS), "full"
            )
        )
        report = all_pairs.dropna().withColumn("outcome", F.lit("kept"))
        if update_result is not None:
            old_links, updated_family = update_result
            added, removed = (
                all_pairs.filter(F.isnull(column))
                for column in ("old_similarity", "new_similarity")
            )
            old_links = lookup_join(
                old_links,
                materialize(_explode_owners(added).distinct()),
                "owner",
                "left_semi",
            )
            added = _with_similarity(
                added, SetFamily.build(old_links), "old_similarity"
            )
            removed = _with_similarity(removed, updated_family, "new_similarity")
            for outcome, pairs in (("added", added), ("removed", removed)):
                report = report.unionByName(pairs.withColumn("outcome", F.lit(outcome)))
        return as_business_pairs(report, "old_similarity", "new_similarity", "outcome")

    def _add(
        self, ratings: DataFrame, version: int | None = None
    ) -> tuple[DataFrame, SetFamily] | None:
        """Commit a batch and return the stored links read and the sets searched, or None if no link is new.

        Large batches use a full merge: they affect most sets, so lookups would move the stored links several times.
        """
        batch_links = to_audience_links(ratings)
        n_batch_links = batch_links.count()
        if (
            n_batch_links > SHORT_BATCH
            and n_batch_links * LINKS_PER_LOOKUP > self.links.read().count()
        ):
            return self._merge(batch_links, version)
        return self._look_up(batch_links, version)

    def _merge(
        self, batch_links: DataFrame, version: int | None
    ) -> tuple[DataFrame, SetFamily] | None:
        """Build all sets in one shuffle and search them, writing only the new links and changed pairs."""
        self._follow_links()
        stored_links = self.raters.read()
        family, new_links = SetFamily.merge(stored_links, batch_links)
        if new_links.isEmpty():
            return None
        new_pairs = materialize(find_pairs_in_family(family, self.likeness))
        self._commit(
            new_pairs, self.pairs().toDF(*OWNERS, "stored"), new_links, version
        )
        return stored_links, family

    def _look_up(
        self, batch_links: DataFrame, version: int | None
    ) -> tuple[DataFrame, SetFamily] | None:
        """Fetch and search only the sets whose similar pairs the batch could affect.

        A pair can newly qualify only by gaining a common rater, and can change only if one of its
        businesses gained a rater. Sets are therefore fetched only for the stored pairs of those businesses,
        and for pairs that gained a common rater and pass the size and parity filters. Each table read is
        pruned to the partitions that contain these raters or businesses.
        """
        batch_links = materialize(batch_links.distinct())
        existing_links = materialize(self.links.matching(batch_links, ["member"]))
        new_links, n_new = materialize_and_count(
            batch_links.join(existing_links, list(LINK), "left_anti")
        )
        if not n_new:
            return None
        self._follow_links()
        stored_pairs = self.neighbors.matching(new_links, ["owner"]).select(
            F.least(*ENDS), F.greatest(*ENDS), "similarity"
        )
        old_pairs = materialize(stored_pairs.toDF(*OWNERS, "stored").distinct())
        owners = self._contenders(
            existing_links.unionByName(new_links), new_links
        ).union(_explode_owners(old_pairs))
        owners = materialize(owners.distinct())
        owner_links = materialize(self.raters.matching(owners, ["owner"]))
        family = SetFamily.build(
            owner_links.unionByName(
                lookup_join(new_links, owners, "owner", "left_semi")
            )
        )
        new_pairs = materialize(
            filter_pairs_by_owners(
                find_pairs_in_family(family, self.likeness), new_links
            )
        )
        self._commit(new_pairs, old_pairs, new_links, version)
        return owner_links, family

    def _commit(
        self,
        new_pairs: DataFrame,
        old_pairs: DataFrame,
        new_links: DataFrame,
        version: int | None,
    ) -> None:
        """Upsert the changed pairs, delete the ``old_pairs`` missing from ``new_pairs``, then append the links."""
        upserts = new_pairs.join(old_pairs, list(OWNERS), "left").filter(
            ~F.col("similarity").eqNullSafe(F.col("stored"))
        )
        deletes = old_pairs.join(new_pairs, list(OWNERS), "left_anti")
        self.neighbors.upsert(
            symmetrize_pairs(upserts), version, delete=symmetrize_pairs(deletes)
        )
        self.links.append(new_links, version)

    def _contenders(self, member_links: DataFrame, new_links: DataFrame) -> DataFrame:
        """Return the owners of the candidate pairs that the new links may have made similar.

        ``member_links`` holds all links of the members in the batch. Pair generation is skipped for hot
        members, which have more new links than the group limit: all of their owners become candidates.
        Joins use hashed ids, and owners get a surrogate key, so links are never shuffled as strings.
        """
        sizes = _merge_set_sizes(
            self.sizes.matching(member_links), _compute_set_sizes(new_links)
        )
        sizes = materialize(sizes.withColumn("code", F.monotonically_increasing_id()))

        def join_sizes(links: DataFrame) -> DataFrame:
            hashed = links.select(*(token(name).alias(name) for name in LINK))
            joined = lookup_join(
                hashed, sizes.withColumn("owner", token("owner")), "owner", "inner"
            )
            return materialize(joined.drop("owner"))

        new_rows, all_rows = run_concurrently(
            self.spark, lambda: join_sizes(new_links), lambda: join_sizes(member_links)
        )
        hot_members = materialize(
            new_rows.groupBy("member")
            .count()
            .filter(F.col("count") > group_limit(self.spark))
        )
        new_rows = lookup_join(new_rows, hot_members, "member", "left_anti")
        co_rated_pairs = tiled_join(
            suffix_columns(new_rows, "_1", "member"),
            suffix_columns(all_rows, "_2", "member"),
            "member",
        )
        candidates = co_rated_pairs.filter(
            (F.col("code_1") != F.col("code_2")) & self.likeness.is_possible()
        )
        owner_keys = candidates.select(
            F.explode(F.array("code_1", "code_2")).alias("code")
        )
        owner_keys = owner_keys.union(
            lookup_join(all_rows, hot_members, "member", "left_semi").select("code")
        )
        return sizes.join(owner_keys.distinct(), "code").select("owner")

    def _follow_links(self) -> None:
        run_concurrently(self.spark, self._catch_up_raters, self._catch_up_sizes)

    def _catch_up_raters(self) -> None:
        version = self.links.version()
        new_links = self.links.appended_since(self.raters.version())
        if new_links is None:
            links = self.links.read()
            self.raters.replace(links, version, links.count())
        else:
            self.raters.append(new_links, version)

    def _catch_up_sizes(self) -> None:
        version = self.links.version()
        new_links = self.links.appended_since(self.sizes.version())
        if new_links is None:
            self.sizes.replace(_compute_set_sizes(self.links.read()), version)
        elif self.sizes.version() < version:
            self.sizes.upsert(
                _merge_set_sizes(
                    self.sizes.matching(new_links), _compute_set_sizes(new_links)
                ),
                version,
            )


def _compute_set_sizes(links: DataFrame) -> DataFrame:
    return links.groupBy("owner").agg(F.count("*").alias("size"), parity())


def _merge_set_sizes(sizes: DataFrame, deltas: DataFrame) -> DataFrame:
    """Combine existing set sizes and parities with the ``deltas`` computed from newly added members."""
    return (
        sizes.union(deltas)
        .groupBy("owner")
        .agg(F.sum("size").alias("size"), F.bit_xor("parity").alias("parity"))
    )


def _with_similarity(pairs: DataFrame, family: SetFamily, column: str) -> DataFrame:
    """Set ``column`` to each pair's similarity in ``family``, or to null if either owner is missing from it."""
    similarities = family.measure(family.as_candidates(pairs.select(*OWNERS)))
    return pairs.drop(column).join(
        similarities.select(*OWNERS, F.col("similarity").alias(column)),
        list(OWNERS),
        "left",
    )


def _explode_owners(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*OWNERS)).alias("owner"))


def filter_pairs_by_owners(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pairs with at least one owner in ``links``."""
    flagged = pairs
    for owner_col in OWNERS:
        flagged = flag_presence(
            flagged,
            links.withColumnRenamed("owner", owner_col),
            owner_col,
            f"has_{owner_col}",
        )
    return flagged.filter(F.col("has_owner_1") | F.col("has_owner_2")).select(
        *pairs.columns
    )
