"""Build a Merkle manifest of a table, with an inclusion proof for every row, using a butterfly exchange.

The rows of each group are sorted and hashed into leaves. At each level, every ``fanout`` consecutive nodes
(possibly fewer at the end) are hashed into a parent until one node remains: the group's subroot. Subroots are
combined into the root in the same way. Digests are SHA-256 in lowercase hex, and parents hash that hex text.

Leaves are split into aligned *partitions* whose size is a power of the fanout, and each hashes its own subtree.
In round r, partitions whose indices differ only in digit r exchange their current roots, and each computes the
common parent. After the last round every partition holds the subroot and the siblings along its own path, so no
top-down pass is needed. The same exchange then runs across groups. No step processes more than one partition's
leaves or ``fanout`` digests, and proofs are only assembled where they are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinrate.llm.saved import load_tables, save_tables
from kinrate.operators.joins import flag_presence, lookup_join
from kinrate.operators.ranking import number_rows, rank_in_groups
from kinrate.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_observed,
)
from kinrate.runtime.settings import compute_bound_partition_count

# One entry per level from the leaf up, holding the node's left and right sibling digests.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"
PARTITION_KEY = ("key", "partition")


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree configuration. Leaves hash ``fields`` and are sorted by ``order``, with one tree per ``group``.

    ``partition_leaves`` is the maximum number of leaves per partition. It affects execution only, not results.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    order: str = "doc_id"
    fanout: int = 2
    partition_leaves: int = 1024

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a node needs at least two children")

    @property
    def partition_levels(self) -> int:
        return max(self.height(self.partition_leaves + 1) - 1, 0)

    def height(self, n_nodes: int) -> int:
        """Return the number of levels needed to reduce ``n_nodes`` nodes to one."""
        return sum(
            self.fanout**level < n_nodes for level in range(n_nodes.bit_length())
        )

    def height_of(self, n_nodes: Column, max_height: int) -> Column:
        """Return ``height`` as a column expression, capped at ``max_height``."""
        return sum(
            ((n_nodes > self.fanout**level).cast("int") for level in range(max_height)),
            F.lit(0),
        )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest of a table.

    ``leaves`` has one narrow row per leaf. ``partitions`` has each partition's upper proof, subroot and root.
    """

    leaves: DataFrame
    partitions: DataFrame
    layout: TreeLayout

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by ``save``. Check its ``root`` against a trusted one before relying on it."""
        layout, tables = load_tables(spark, path, "leaves", "partitions")
        return cls(*tables, TreeLayout(**layout | {"fields": tuple(layout["fields"])}))

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. Row data is limited to digests and the order and group columns."""
        save_tables(
            self.leaves.sparkSession,
            path,
            asdict(self.layout),
            leaves=self.leaves,
            partitions=self.partitions,
        )

    def root(self) -> str | None:
        """Return the root digest of the table, or None if it was empty."""
        return next((row.root for row in self.partitions.take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each row's order and group columns, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._with_proofs(self.leaves)

    def proofs_of(self, requested: DataFrame) -> DataFrame:
        """Return ``proofs`` for the requested IDs (order column values), hashing only their partitions.

        Matching is null-safe. Requested IDs are deduplicated, and IDs missing from the manifest get no proof.
        """
        ids = materialize(
            requested.select(F.col(self.layout.order).alias("id")).distinct()
        )
        partitions = materialize(
            _filter_by_ids(self.leaves, "id", ids, "left_semi")
            .select(*PARTITION_KEY)
            .distinct()
        )
        proofs = self._with_proofs(
            lookup_join(self.leaves, partitions, PARTITION_KEY, "left_semi")
        )
        return _filter_by_ids(proofs, self.layout.order, ids, "left_semi")

    def updated(self, upserts: DataFrame, deletes: DataFrame | None = None) -> Manifest:
        """Return the manifest with upserts and deletes applied, without reading the table's other rows.

        Existing rows whose ID (order column value, including null) appears in ``upserts`` or ``deletes`` are
        removed, then ``upserts`` are inserted with duplicates preserved. A row may change group, and unknown IDs
        remove nothing. The result equals running ``build_manifest`` on the updated table.
        """

        def merge_leaves() -> DataFrame:
            new_leaves = materialize(_build_leaves(upserts, self.layout))
            ids = (
                new_leaves.select("id")
                if deletes is None
                else new_leaves.select("id").union(deletes.select(self.layout.order))
            )
            return _filter_by_ids(
                self.leaves.select(*new_leaves.columns),
                "id",
                ids.distinct(),
                "left_anti",
            ).union(new_leaves)

        return _build_manifest_from_leaves(
            upserts.sparkSession, merge_leaves, self.layout
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Check ``proofs`` against a copy of the table, adding ``found_leaf``, ``folded_root`` and ``verified``.

        Rows are matched by a null-safe join on the order column. If several match, an unchanged row is preferred,
        then the one with the smallest leaf digest. Missing rows have null digests and fail verification.
        Use ``unlisted`` to find rows of the copy that are not in the manifest.
        """
        actual_leaves = materialize(
            _build_leaves(df, self.layout).select(
                F.struct("id").alias("sought"), "leaf"
            )
        )
        by_id = actual_leaves.groupBy("sought").agg(
            F.min("leaf").alias("found_leaf"), F.max("leaf").alias("last_leaf")
        )
        # Only IDs with more than one distinct digest need conflict resolution.
        conflicts = lookup_join(
            actual_leaves,
            by_id.filter("found_leaf != last_leaf"),
            "sought",
            "left_semi",
        )
        matched = lookup_join(
            self.leaves.withColumn("sought", F.struct("id")), by_id, "sought"
        )
        matched = flag_presence(matched, materialize(conflicts), "leaf", "is_unchanged")
        found_leaf = F.when(F.col("is_unchanged"), F.col("leaf")).otherwise(
            F.col("found_leaf")
        )
        proofs = self._with_proofs(
            matched.select(*self.leaves.columns, found_leaf.alias("found_leaf"))
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("found_leaf"), F.col("proof"))
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows in a copy of the table that were added or changed since the manifest was built."""
        hashed = df.select(
            F.struct("*").alias("row"), leaf_digest(self.layout.fields).alias("leaf")
        )
        return lookup_join(
            hashed, self.leaves.select("leaf").distinct(), "leaf", "left_anti"
        ).select("row.*")

    def changes_since(self, older: Manifest) -> DataFrame:
        """Return the IDs (order column values) whose rows differ between manifests, without reading either table.

        Each ID has ``n_added`` and ``n_removed`` leaf counts and a ``change`` of ``added``, ``removed``, or
        ``changed`` if both apply. Duplicate rows are counted individually, and null is a valid ID. Groups with an
        unchanged subroot are skipped.
        """
        if (
            replace(older.layout, partition_leaves=self.layout.partition_leaves)
            != self.layout
        ):
            raise ValueError("only manifests of one layout can be compared")
        new, old = (
            manifest.partitions.select("key", "subroot") for manifest in (self, older)
        )
        signed = self.leaves.withColumn("gain", F.lit(1)).unionByName(
            older.leaves.withColumn("gain", F.lit(-1))
        )
        candidates = lookup_join(
            signed,
            materialize(new.distinct().intersect(old.distinct())),
            "key",
            "left_anti",
        )
        deltas = (
            candidates.groupBy("id", "leaf")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain != 0")
        )
        n_added, n_removed = (
            F.sum(F.greatest(sign * F.col("gain"), F.lit(0))) for sign in (1, -1)
        )
        change = (
            F.when(n_removed == 0, "added")
            .when(n_added == 0, "removed")
            .otherwise("changed")
        )
        changes = deltas.groupBy("id").agg(n_added, n_removed, change)
        return changes.toDF(self.layout.order, "n_added", "n_removed", "change")

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        layout = self.layout

        def attach_proofs(levels: Column) -> Column:
            def with_proof(row: Column, leaf_index: Column) -> Column:
                non_root_levels = F.slice(levels, 1, F.size(levels) - 1)
                lower_proof = F.transform(
                    non_root_levels,
                    lambda nodes, level: _proof_step_at_level(
                        nodes, leaf_index, level, layout.fanout
                    ),
                )
                return row.withField("proof", F.concat(lower_proof, "proof"))

            return F.transform("rows", with_proof)

        subtrees = _group_by_partition(leaves).join(
            self.partitions, list(PARTITION_KEY)
        )
        proofs = subtrees.select(
            "key",
            "subroot",
            "root",
            F.inline(_let(_build_subtree_levels(layout), attach_proofs)),
        )
        key_cols = F.col("id").alias(layout.order), F.col("key.group").alias(
            layout.group
        )
        return proofs.select(
            *key_cols,
            *leaves.drop(*PARTITION_KEY, "id", "group_size").columns,
            "subroot",
            "root",
            "proof",
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof (see ``PROOF_SCHEMA``). Return null for a null leaf."""
    root = F.aggregate(
        proof,
        leaf,
        lambda node, step: _parent_hash(
            F.concat(step["before"], F.array(node), step["after"])
        ),
    )
    return F.when(leaf.isNotNull(), root)


def build_manifest(df: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Hash every row in a single scan and build the Merkle trees.

    Groups and order column values are sorted nulls first, then in byte order. Ties are broken by leaf digest, so
    duplicate rows become adjacent leaves, each with its own proof. Empty and null text hash differently, text is
    never truncated, and columns outside the layout are ignored. An empty table has no root and no proofs.
    """
    return _build_manifest_from_leaves(
        df.sparkSession, lambda: _build_leaves(df, layout), layout
    )


def _build_manifest_from_leaves(
    spark: SparkSession,
    get_unsorted_leaves: Callable[[], DataFrame],
    layout: TreeLayout,
) -> Manifest:
    def assign_positions() -> DataFrame:
        ranked = rank_in_groups(
            materialize(get_unsorted_leaves()), "key", ["id", "leaf"]
        )
        partition_expr = (
            f"(rank - 1) div {layout.fanout**layout.partition_levels} AS partition"
        )
        return ranked.selectExpr(
            "key", partition_expr, "group_size", "rank - 1 AS position", "id", "leaf"
        )

    leaves = materialize_with_cleanup(spark, assign_positions)
    return Manifest(
        leaves,
        materialize_with_cleanup(spark, lambda: _build_upper_proofs(leaves, layout)),
        layout,
    )


def _filter_by_ids(df: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join of ``id_col`` against a table of distinct ``id`` values."""
    keyed = df.withColumn("sought", F.struct(F.col(id_col).alias("id")))
    return lookup_join(
        keyed, ids.select(F.struct("id").alias("sought")), "sought", how
    ).drop("sought")


def _build_leaves(df: DataFrame, layout: TreeLayout) -> DataFrame:
    """Hash each row into a leaf. The group is wrapped in a struct to make it a null-safe join key."""
    key = F.struct(F.col(layout.group).alias("group"))
    return df.select(key, layout.order, leaf_digest(layout.fields)).toDF(
        "key", "id", "leaf"
    )


def _build_upper_proofs(leaves: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return each partition with its ``subroot``, the ``root``, and the ``proof`` from its subtree to the root."""
    n_partitions = F.expr(
        f"(group_size - 1) div {layout.fanout**layout.partition_levels} + 1"
    )
    partition_roots = _group_by_partition(leaves).select(
        *PARTITION_KEY, n_partitions, F.element_at(_build_subtree_levels(layout), -1)[0]
    )
    partition_roots, metrics = materialize_observed(
        partition_roots.toDF("key", "seat", "n_seats", "node"), most=F.max("n_seats")
    )
    within_groups = materialize(
        _butterfly_reduce(partition_roots, ["key"], metrics["most"] or 0, layout)
    )

    groups, n_groups = number_rows(
        within_groups.filter("seat = 0").select("key", "node"), ["key"], "seat"
    )
    across_groups = _butterfly_reduce(
        groups.withColumn("n_seats", F.lit(n_groups)), [], n_groups, layout
    )
    across_groups = across_groups.selectExpr("key", "node AS root", "proof AS above")
    return lookup_join(within_groups, across_groups, "key").selectExpr(
        "key",
        "seat AS partition",
        "node AS subroot",
        "root",
        "concat(proof, above) AS proof",
    )


def _butterfly_reduce(
    nodes: DataFrame, tree_keys: Sequence[str], max_nodes: int, layout: TreeLayout
) -> DataFrame:
    """Replace each ``node`` with the root of its tree, identified by ``tree_keys``, and add its ``proof``.

    ``seat`` is a node's zero-based slot index and ``n_seats`` is its tree's node count. Each tree is padded with
    empty slots to a power of the fanout. These take part in the exchange in place of the missing peers of an
    incomplete last subtree.
    """
    fanout = layout.fanout
    n_rounds = layout.height(max_nodes)
    slot = F.col("seat")
    nodes = nodes.withColumn("n_rounds", layout.height_of(F.col("n_seats"), n_rounds))
    last_slot = F.lit([fanout**level - 1 for level in range(n_rounds + 1)])[
        F.col("n_rounds")
    ]
    slots = nodes.withColumn("seat", F.explode(F.sequence(slot, last_slot, "n_seats")))
    is_occupied = slot < F.col("n_seats")
    slots = slots.withColumns(
        {
            "node": F.when(is_occupied, F.col("node")),
            "proof": F.array().cast(PROOF_SCHEMA),
        }
    )
    for round_index in range(n_rounds):
        digit = F.expr(f"int(seat div {fanout**round_index} % {fanout})")
        peer_window = Window.partitionBy(
            *tree_keys, slot - digit.cast("long") * fanout**round_index
        ).orderBy(slot)
        peer_window = peer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        updates = {
            "node": _parent_hash(F.col("run")),
            "proof": F.array_append("proof", _build_proof_step(F.col("run"), digit)),
        }
        should_update = (F.col("n_rounds") > round_index) & (F.size("run") > 0)
        slots = slots.withColumn(
            "run", F.collect_list("node").over(peer_window)
        ).withColumns(
            {
                name: F.when(should_update, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    return slots.filter(is_occupied).drop("run", "n_rounds")


def _group_by_partition(leaves: DataFrame) -> DataFrame:
    """Collect each partition's leaves into a sorted ``rows`` array."""
    row = F.struct(
        "position", *leaves.drop(*PARTITION_KEY, "group_size", "position").columns
    )
    grouped = leaves.repartition(
        compute_bound_partition_count(leaves.sparkSession), *PARTITION_KEY
    ).groupBy(*PARTITION_KEY, "group_size")
    return grouped.agg(F.sort_array(F.collect_list(row)).alias("rows"))


def _build_subtree_levels(layout: TreeLayout) -> Column:
    """Build a partition's subtree levels from leaves to root. A partial last partition gets the same height."""

    def hash_level(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(layout.fanout))
        return F.transform(
            starts, lambda start: _parent_hash(F.slice(nodes, start, layout.fanout))
        )

    return F.aggregate(
        F.array_repeat(
            F.lit(0), layout.height_of(F.col("group_size"), layout.partition_levels)
        ),
        F.array("rows.leaf").cast("array<array<string>>"),
        lambda levels, _: F.array_append(levels, hash_level(F.element_at(levels, -1))),
    )


def _parent_hash(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _proof_step_at_level(
    nodes: Column, leaf_index: Column, level: Column, fanout: int
) -> Column:
    """Return a leaf's proof step at ``level``, given that level's ``nodes``."""
    node_index = (leaf_index / F.pow(F.lit(fanout), level)).cast("int")
    return _let(
        node_index,
        lambda i: _build_proof_step(
            F.slice(nodes, i - i % fanout + 1, fanout), i % fanout
        ),
    )


def _build_proof_step(children: Column, index: Column) -> Column:
    return F.struct(
        F.slice(children, 1, index).alias("before"),
        F.slice(children, index + 2, F.size(children)).alias("after"),
    )


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), function)[0]
