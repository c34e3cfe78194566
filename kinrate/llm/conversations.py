"""Build a prefix trie over a table of conversations using vertical bitmaps.

Each node represents a prefix of turns shared by a set of conversations, its *members*. The trie measures
how much of a chat corpus consists of shared prefixes, and therefore how many tokens a prefix cache would save.

Conversations are sorted by their turns and split into *shards*. Each shard builds an inverted index from
(position, turn) to a bitset of conversations. A depth-first traversal intersects a node's bitset with the postings
of the next position: each result is a child, and its popcount is the member count. Members with no next turn end
at the node. Because of the sort order, only nodes on the paths of a shard's first and last conversation can span
shards, so only those are merged. Each shard also receives the previous shard's last conversation, to identify
nodes that were already counted.

Long conversations are split into *segments* with a fixed number of turns, sorted by a hash of the preceding turns.
This limits each task to one shard of segments, however long or frequent a conversation is. Turns are compared by
128 bits of their SHA-256 hash, and text is shuffled only to break ties in turn order.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinrate.operators.joins import flag_presence, lookup_join
from kinrate.operators.ranking import number_rows, rank_in_groups
from kinrate.runtime.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_and_count,
)
from kinrate.runtime.settings import compute_bound_partition_count

NODE_KEY = ("conv_id", "depth")
SEGMENT_KEY = ("conv_id", "first_depth")
TOTALS = ("n_children", "n_forks", "saved_tokens")

# One shard's partial aggregate for a node. ``name`` is set if the node may span shards; likewise ``parent_name``.
PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys((*NODE_KEY, "parent_conv_id", "n_convs", *TOTALS), pa.int64())
    | {
        "name": pa.binary(),
        "parent_name": pa.binary(),
        "is_entry": pa.bool_(),
        "ends": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TrieSettings:
    """Maximum segments per shard and maximum turns per segment. Neither affects the result."""

    shard_size: int = 1024
    segment_turns: int = 256


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie whose ``nodes`` and ``ends`` are keyed by smallest member ``conv_id`` and ``depth``.

    Each node has ``parent_conv_id``, ``n_convs``, ``n_children``, and its subtree's ``n_leaves`` and
    ``saved_tokens``: the sum of each turn's word count times the number of members that repeat it. ``ends`` lists
    the ``conv_ids`` that end at a node, in ascending order and in pages no larger than a shard.
    """

    nodes: DataFrame
    ends: DataFrame

    def coverage(self) -> DataFrame:
        """Return each ``conv_id`` with its ``n_turns`` and a ``status`` indicating whether it is redundant.

        The status is ``opening`` for a prefix of a longer conversation, otherwise ``copy`` for a duplicate of one
        with a smaller id, and otherwise ``kept``. One conversation is kept per leaf, and together they cover every node.
        """
        pages = lookup_join(
            self.ends, self.nodes.select(*NODE_KEY, "n_children"), NODE_KEY, "inner"
        )
        members = pages.select(
            *NODE_KEY, "n_children", F.explode("conv_ids").alias("member")
        )
        status = F.when(F.col("n_children") > 0, "opening").when(
            F.col("member") > F.col("conv_id"), "copy"
        )
        return members.select("member", "depth", status.otherwise("kept")).toDF(
            "conv_id", "n_turns", "status"
        )

    def shared_turns(self) -> DataFrame:
        """Return each ``conv_id`` with its ``n_turns`` and the longest prefix it shares with a smaller id.

        ``n_shared`` is the prefix length, and ``shared_with`` is the smallest id with that prefix, or null if no
        turn is shared. Training only on the turns after the shared prefix covers every trie node exactly once.
        """
        members = self.ends.select(
            F.explode("conv_ids").alias("member"), F.struct(*NODE_KEY).alias("last")
        )
        # Once a conversation diverges from all smaller ids, it is the smallest member of every later node on its path.
        branch_node = F.struct(
            F.col("parent_conv_id").alias("conv_id"),
            (F.col("depth") - 1).alias("depth"),
        )
        branch_points = self.nodes.where("NOT conv_id <=> parent_conv_id").select(
            "conv_id", branch_node
        )
        joined = members.join(branch_points.toDF("member", "left_at"), "member", "left")
        prefix = F.coalesce("left_at", "last")
        prefix_cols = F.greatest(prefix["depth"], F.lit(0)), F.when(
            prefix["depth"] > 0, prefix["conv_id"]
        )
        return joined.select("member", "last.depth", *prefix_cols).toDF(
            "conv_id", "n_turns", "n_shared", "shared_with"
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        The hash must be computed sequentially, so one task streams all of a node's pages, one batch at a time.
        """

        def compute_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pages = (
                page
                for batch in batches
                for page in zip(*(column.to_pylist() for column in batch.columns))
            )
            nodes = (
                (*key, _compute_digest(node_pages))
                for key, node_pages in groupby(pages, lambda page: page[:2])
            )
            for rows in batched(nodes, 10_000):
                yield pa.record_batch(list(zip(*rows)), [*NODE_KEY, "ends_sha256"])

        sorted_ends = self.ends.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, F.col("conv_ids")[0]
        )
        pages = sorted_ends.select(
            *NODE_KEY,
            F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary"),
        )
        digests = pages.toDF(*NODE_KEY, "page").mapInArrow(
            compute_digests, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, list(NODE_KEY), "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``digest`` of its role and text, and ``n_words``.

    Turns are ordered by ``turn`` (nulls first), then by role and text, so duplicate rows count as separate turns.
    A null role or text is treated as empty, and text length is unlimited. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.struct("turn"), role, text
    )
    turn_key = ("conv_id", "place")
    turns = turns.toDF(*turn_key, "role", "text").dropna(subset=["conv_id"])

    def rank_turns() -> DataFrame:
        ties, n_ties = materialize_and_count(
            turns.groupBy(*turn_key).count().where("count > 1")
        )
        flagged = (
            flag_presence(turns, ties, turn_key, "ties")
            if n_ties
            else turns.withColumn("ties", F.lit(False))
        )
        projected = flagged.select(
            *turn_key,
            F.when(F.col("ties"), F.struct("role", "text")).alias("wording"),
            _short_hash(F.concat_ws(":", F.length("role"), "role", "text")).alias(
                "digest"
            ),
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
            .cast("long")
            .alias("n_words"),
        )
        ranked = rank_in_groups(materialize(projected), "conv_id", ["place", "wording"])
        return ranked.select(
            "conv_id", F.col("rank").alias("depth"), "digest", "n_words"
        )

    return materialize_with_cleanup(conversations.sparkSession, rank_turns)


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    settings: TrieSettings = TrieSettings(),
) -> PrefixTrie:
    """Build the trie from the output of ``number_turns``, plus any additional ``conv_ids`` that have no turns.

    The root has depth 0 and no parent, and conversations with no turns end there. Duplicate conversations are
    members of the same nodes. If there are no conversations, the trie has no nodes, not even a root.
    """
    partial_nodes = materialize_with_cleanup(
        turns.sparkSession, lambda: _build_partial_nodes(turns, conv_ids, settings)
    )
    sums = (F.sum(name).alias(name) for name in ("n_convs", *TOTALS))
    merged = partial_nodes.dropna(subset=["name"]).groupBy(
        "name", "parent_name", "depth", "is_entry"
    )
    merged = materialize(merged.agg(F.min("conv_id").alias("conv_id"), *sums))

    def with_merged_id(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        ids = merged.select("name", "conv_id").toDF(key_col, id_col)
        return df.where(F.isnull(key_col)).unionByName(
            lookup_join(df.drop(id_col).dropna(subset=[key_col]), ids, key_col)
        )

    nodes = partial_nodes.where(F.isnull("name")).unionByName(
        merged.where("NOT is_entry"), allowMissingColumns=True
    )
    nodes = with_merged_id(nodes, "parent_name", "parent_conv_id").withColumn(
        "n_leaves", F.col("n_forks") + 1
    )
    ends = with_merged_id(
        partial_nodes.where("size(ends) > 0 AND NOT is_entry"), "name", "conv_id"
    )
    return PrefixTrie(
        nodes.select(
            *NODE_KEY,
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        ends.select(*NODE_KEY, F.col("ends").alias("conv_ids")),
    )


def _short_hash(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, max_turns: int
) -> DataFrame:
    """Group turns into segments holding the ``digests`` and word counts (``words``) after each ``first_depth``.

    ``entry`` is a hash of the preceding turns. A segment starts at every multiple of ``max_turns`` that a
    conversation reaches, and is empty if the conversation ends exactly there.
    """
    rows = turns.withColumn(
        "first_depth", F.expr(f"(depth - 1) div {max_turns:d} * {max_turns:d}")
    )
    boundaries = turns.where(F.col("depth") % max_turns == 0).select(
        "conv_id", F.col("depth").alias("first_depth")
    )
    if conv_ids is not None:
        boundaries = boundaries.union(
            conv_ids.select(F.col("conv_id").cast("long"), F.lit(0)).dropna()
        )
    turn = F.when(F.isnotnull("depth"), F.struct("depth", "digest", "n_words"))
    grouped = rows.unionByName(boundaries, allowMissingColumns=True).groupBy(
        *SEGMENT_KEY
    )
    segments = grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = materialize(
        segments.selectExpr(
            *SEGMENT_KEY, "turns.digest AS digests", "turns.n_words AS words"
        )
    )

    # The window aggregates only two 64-bit hashes per full segment of a conversation.
    hash_input = F.concat_ws(
        ":", "first_depth", F.transform("digests", lambda digest: F.hex(digest))
    )
    full_segments = segments.where(F.size("digests") == max_turns).select(
        *SEGMENT_KEY, _short_hash(hash_input).alias("hash")
    )
    prefix_window = Window.partitionBy("conv_id").orderBy("first_depth")
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "hash")).over(prefix_window)
        for seed in (1, 2)
    )
    entries = full_segments.select(
        "conv_id", F.col("first_depth") + max_turns, F.concat_ws(":", *hash_parts)
    ).toDF(*SEGMENT_KEY, "entry")
    first_segments = segments.where("first_depth = 0").withColumn("entry", F.lit(""))
    return first_segments.unionByName(
        segments.where("first_depth > 0").join(materialize(entries), list(SEGMENT_KEY))
    )


def _build_partial_nodes(
    turns: DataFrame, conv_ids: DataFrame | None, settings: TrieSettings
) -> DataFrame:
    """Traverse all shards and return their partial nodes.

    Any continuation segments are traversed first, to compute the subtree totals below the earlier segments.
    A subtree's totals can be attributed to any one of its members, since they all share the same ancestors.
    """
    segments = _build_segments(turns, conv_ids, settings.segment_turns)
    segments, _ = number_rows(
        segments, ["first_depth", "entry", "digests", "conv_id"], "number"
    )
    continuations = segments.where("first_depth > 0")
    if not continuations.isEmpty():
        entries = (
            _traverse_shards(continuations, settings.shard_size)
            .where("is_entry")
            .select(*NODE_KEY, *TOTALS)
            .toDF(*SEGMENT_KEY, *TOTALS)
        )
        suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("first_depth"))
        totals = F.struct(
            "goes_on",
            "n_children",
            *(F.sum(name).over(suffix_window).alias(name) for name in TOTALS[1:]),
        )
        segment_totals = (
            continuations.selectExpr(*SEGMENT_KEY, "size(words) > 0 goes_on")
            .join(entries, list(SEGMENT_KEY), "left")
            .fillna(0)
        )
        subtree_totals = segment_totals.select(
            "conv_id", F.col("first_depth") - settings.segment_turns, totals
        )
        segments = segments.join(
            materialize(subtree_totals.toDF(*SEGMENT_KEY, "below")),
            list(SEGMENT_KEY),
            "left",
        )
    return _traverse_shards(segments, settings.shard_size)


def _traverse_shards(segments: DataFrame, shard_size: int) -> DataFrame:
    """Return each shard's partial nodes. Its last segment is copied to the next shard as an overlap row (``guest``)."""
    current_shard, next_row_shard = (
        F.expr(f"(number + {offset}) div {shard_size:d}") for offset in (0, 1)
    )
    sharded = segments.withColumn(
        "shard", F.explode(F.sequence(current_shard, next_row_shard))
    )
    sharded = sharded.withColumn("guest", F.col("shard") != current_shard)
    grouped = sharded.repartition(
        compute_bound_partition_count(segments.sparkSession), "shard"
    ).groupBy("shard")
    return grouped.applyInArrow(_traverse_shard, from_arrow_schema(PARTIAL_NODE_SCHEMA))


def _traverse_shard(segments: pa.Table) -> pa.Table:
    rows = segments.sort_by("number").to_pylist()
    indexes = (
        _Bitmaps(list(group))
        for _, group in groupby(rows, lambda row: (row["first_depth"], row["entry"]))
    )
    nodes = [node for index in indexes for node in index.walk()]
    return pa.table(
        {
            name: [getattr(node, name) for node in nodes]
            for name in PARTIAL_NODE_SCHEMA.names
        },
        PARTIAL_NODE_SCHEMA,
    )


@dataclass(slots=True)
class _Node:
    """A ``PARTIAL_NODE_SCHEMA`` row. Each child after the first is a fork, so a subtree has ``n_forks + 1`` leaves."""

    members: int
    depth: int
    parent: _Node | None
    name: bytes | None = None
    conv_id: int = 0
    n_convs: int = 0
    n_children: int = 0
    n_forks: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)

    @property
    def is_entry(self) -> bool:
        """Whether this is the root of continuation segments, a placeholder for the preceding segments' last node."""
        return self.parent is None and self.depth > 0

    @property
    def parent_conv_id(self) -> int | None:
        return self.parent and self.parent.conv_id

    @property
    def parent_name(self) -> bytes | None:
        return self.parent and self.parent.name


class _Bitmaps:
    """Vertical bitmap index over sorted segments with the same ``entry``. Bit n represents the n-th segment."""

    def __init__(self, segments: list[dict]) -> None:
        self.segments = segments
        self.guest = int(segments[0]["guest"])
        self.postings: dict[tuple[int, bytes], int] = defaultdict(int)
        self.ending: dict[int, int] = defaultdict(int)
        for i, segment in enumerate(segments):
            for posting_key in enumerate(segment["digests"]):
                self.postings[posting_key] |= 1 << i
            self.ending[len(segment["digests"])] |= 1 << i

    def walk(self) -> list[_Node]:
        """Return the nodes that have a member other than the overlap row, with their subtree totals."""
        first_segment = self.segments[0]
        all_members = (1 << len(self.segments)) - 1
        visited = []
        stack = [
            _Node(
                all_members,
                first_segment["first_depth"],
                None,
                f"entry {first_segment['entry']}".encode(),
            )
        ]
        while stack:
            node = stack.pop()
            if local_members := node.members & ~self.guest:
                node.conv_id = min(
                    segment["conv_id"] for segment in self._each(local_members)
                )
                node.n_convs = local_members.bit_count()
                position = node.depth - first_segment["first_depth"]
                stack += self._children(node, position)
                self._note_ends(node, local_members & self.ending[position])
                visited.append(node)
        for node in reversed(visited[1:]):
            node.parent.n_forks += node.n_forks
            node.parent.saved_tokens += node.saved_tokens
        return visited

    def _children(self, node: _Node, position: int) -> Iterator[_Node]:
        """Yield one child per distinct next turn. An earlier shard already counted the child with the overlap row."""
        boundary_mask = self.guest | 1 << (len(self.segments) - 1)
        continuing = remaining = node.members & ~self.ending[position]
        while remaining:
            segment = next(self._each(remaining))
            digest = segment["digests"][position]
            n_words = segment["words"][position]
            child = _Node(
                node.members & self.postings[position, digest], node.depth + 1, node
            )
            child.saved_tokens = (child.members.bit_count() - 1) * n_words
            if child.members & boundary_mask:
                child.name = hashlib.sha256(node.name + digest).digest()
            if not child.members & self.guest:
                node.n_children += 1
                node.n_forks += remaining != continuing
            remaining ^= child.members
            yield child

    def _note_ends(self, node: _Node, ending_mask: int) -> None:
        """Record the conversations that end at this node, and add the subtree totals of those that continue."""
        for segment in self._each(ending_mask):
            subtree_totals = segment.get("below")
            if subtree_totals:
                node.n_children += subtree_totals["n_children"]
                node.n_forks += subtree_totals["n_forks"]
                node.saved_tokens += subtree_totals["saved_tokens"]
            if not (subtree_totals and subtree_totals["goes_on"]):
                node.ends.append(segment["conv_id"])

    def _each(self, bitset: int) -> Iterator[dict]:
        while bitset:
            lowest_bit = bitset & -bitset
            yield self.segments[lowest_bit.bit_length() - 1]
            bitset ^= lowest_bit


def _compute_digest(pages: Iterator[tuple]) -> str:
    digest = hashlib.sha256()
    for i, (*_, page) in enumerate(pages):
        digest.update(b"," + page if i else page)
    return digest.hexdigest()
