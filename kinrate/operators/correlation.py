"""Correlation weights between the owners of a rating matrix.

The weight of two owners is sum(xy) / sqrt(sum(xx) * sum(yy)) over their common members, where x
and y are stars minus the owner's overall mean (Sarwar et al., 2001).

Light members (see ``Axis.light_degree``) are expanded into all pairs of their owners. Heavy members
are expanded only when the result needs all of those pairs. Otherwise their ratings are looked up
for the requested pairs only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrate.functions.weights import correlation
from kinrate.operators.joins import (
    flag_presence,
    lookup_join,
    suffix_columns,
    tiled_join,
    triangle_join,
)
from kinrate.operators.matrix import (
    CELL_KEY,
    HistoryMatrix,
    Matrix,
    self_join_on_member,
)
from kinrate.operators.pairing import (
    cooccurrence_block_count,
    reduce_cooccurrences,
    with_larger_owners,
)
from kinrate.operators.partner_filter import may_be_partner, build_partner_filters
from kinrate.operators.ranking import top_per_group
from kinrate.operators.sets import OWNERS, canonical_pair_columns
from kinrate.runtime.scratch import (
    materialize,
    materialize_bucketed,
    materialize_observed,
)
from kinrate.runtime.settings import hot_key_rows, partition_count_for_rows

SUM_COLUMNS = ("n_common", "sum_xy", "sum_xx", "sum_yy")
SIZE_COLUMNS = ("size_1", "size_2")

FIRST_IS_SMALLER = "size_1 < size_2 OR size_1 = size_2 AND owner_1 < owner_2"
HOSTED_SCHEMA = "host long, owner_1 long, owner_2 long, n_common long, sum_xy double, sum_xx double, sum_yy double"


def weight() -> Column:
    """Compute a pair's correlation weight from its ``SUM_COLUMNS``. The result is null if the sums are null."""
    return correlation(
        F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy"), F.col("n_common")
    )


def compute_sum_terms(co_ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute each common member's contribution to its pair's ``SUM_COLUMNS``."""
    x, y = F.col("deviation_1"), F.col("deviation_2")
    return co_ratings.select(*keys, F.lit(1).cast("long"), x * y, x * x, y * y).toDF(
        *keys, *SUM_COLUMNS
    )


def aggregate_terms(terms: DataFrame) -> DataFrame:
    """Sum the ``SUM_COLUMNS``, grouping by all other columns."""
    keys = [name for name in terms.columns if name not in SUM_COLUMNS]
    return terms.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))


def _orient_pairs(pairs: DataFrame) -> DataFrame:
    """Return owner pairs with ``walk_first``, which is true if the first owner is smaller by size, then by ID."""
    return pairs.selectExpr(*OWNERS, f"{FIRST_IS_SMALLER} AS walk_first")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate and materialize the output of ``_orient_pairs``."""
    return materialize(_orient_pairs(pairs).distinct())


def _look_up_co_ratings(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each pair from ``_deduplicate_pairs`` to its common members in ``cells``, with both cells' columns."""
    sides = (suffix_columns(cells, suffix, "member") for suffix in ("_1", "_2"))
    return triangle_join(pairs, *sides, OWNERS, "member", F.col("walk_first")).drop(
        "walk_first"
    )


def aggregate_co_ratings(co_ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``deviation_1`` and ``deviation_2`` into the ``SUM_COLUMNS`` for each key."""
    return aggregate_terms(compute_sum_terms(co_ratings, *keys))


def all_pair_sums(
    matrix: Matrix, condition: Column, light_sums: DataFrame | None = None
) -> DataFrame:
    """Compute the ``SUM_COLUMNS`` for every owner pair over the co-ratings that satisfy ``condition``.

    ``condition`` is evaluated on the two cells of a common member, with columns suffixed ``_1`` and ``_2``. Pass
    materialized ``light_pair_sums`` as ``light_sums`` to avoid recomputing the pairs of light members.
    """
    cells = matrix.cells if light_sums is None else matrix.heavy_cells
    terms = compute_sum_terms(
        self_join_on_member(cells, matrix.members.max_degree).filter(condition), *OWNERS
    )
    return aggregate_terms(
        terms
        if light_sums is None
        else terms.unionByName(light_sums.select(*OWNERS, *SUM_COLUMNS))
    )


def light_pair_sums(matrix: Matrix, condition: Column) -> DataFrame:
    """Compute ``all_pair_sums`` over light members only, so the output size is proportional to the matrix.

    A pair of two hot owners may have several rows of partial sums.
    """
    return _light_sums(matrix, matrix.cells.drop("mean"), condition)


def sum_meetings(meetings: pa.Table) -> pa.Table:
    """Aggregate a co-occurrence table from ``reduce_cooccurrences`` into ``HOSTED_SCHEMA`` rows."""
    host, guest, host_dev, guest_dev = (
        meetings[name].to_numpy() for name in (*OWNERS, "deviation_1", "deviation_2")
    )
    x = np.where(host < guest, host_dev, guest_dev)
    y = np.where(host < guest, guest_dev, host_dev)
    keys = {
        "host": host,
        "owner_1": np.minimum(host, guest),
        "owner_2": np.maximum(host, guest),
    }
    terms = pa.table(
        keys | dict(zip(SUM_COLUMNS, (np.ones_like(host), x * y, x * x, y * y)))
    )
    sums = terms.group_by(list(keys), use_threads=False).aggregate(
        [(name, "sum") for name in SUM_COLUMNS]
    )
    return sums.rename_columns({f"{name}_sum": name for name in SUM_COLUMNS})


def hosted_pair_sums(matrix: Matrix) -> DataFrame:
    """The ``SUMS`` over the light members in one row for each pair ``owner_1 < owner_2``.

    A pair is totalled in the block of its smaller owner, its ``host``, and shuffled only if that one is hot.
    """
    sums = reduce_cooccurrences(matrix, "deviation", sum_meetings, HOSTED_SCHEMA)
    return sums.unionByName(hot_pair_sums(matrix)) if matrix.owners.has_hot else sums


def hot_pair_sums(matrix: Matrix) -> DataFrame:
    """Compute the subset of ``hosted_pair_sums`` in which both owners are hot."""
    hot_pairs = self_join_on_member(
        matrix.among_hot_owners.cells, matrix.members.light_degree
    ).filter("owner_1 < owner_2")
    hot_pairs = hot_pairs.withColumn(
        "host", F.expr(f"if({FIRST_IS_SMALLER}, owner_1, owner_2)")
    )
    return aggregate_co_ratings(hot_pairs, "host", *OWNERS)


def store_hosted_sums(matrix: Matrix) -> DataFrame:
    """Materialize ``hosted_pair_sums`` bucketed by host, so ``requested_pair_sums`` can join without shuffling them."""
    return materialize_bucketed(
        hosted_pair_sums(matrix), "host", n_buckets=cooccurrence_block_count(matrix)
    )


def _explode_partners(partner_lists: DataFrame) -> DataFrame:
    return partner_lists.selectExpr("*", "posexplode(owner_list) AS (place, partner)")


def _symmetrize_co_ratings(
    exploded: DataFrame, fields: Sequence[str], *passthrough: str
) -> DataFrame:
    """Emit each cell and its partner in both orders, with their ``fields`` suffixed ``_1`` and ``_2``."""
    pairs = exploded.selectExpr(
        *passthrough,
        *fields,
        *(f"{name}_list[place] AS other_{name}" for name in fields),
    )
    return pairs.withColumn("swap", F.explode(F.lit([False, True]))).selectExpr(
        *passthrough,
        *(f"if(swap, other_{name}, {name}) AS {name}_1" for name in fields),
        *(f"if(swap, {name}, other_{name}) AS {name}_2" for name in fields),
    )


def _light_sums(
    matrix: Matrix, cells: DataFrame, condition: Column, *keys: str
) -> DataFrame:
    """Compute the ``SUM_COLUMNS`` by pair and ``keys`` over the light members of ``cells``.

    ``cells`` holds the matrix cells and any extra columns. Co-ratings are shuffled to the smaller owner of each
    pair as arrays and exploded only in the task that aggregates them. Hot owners are salted by member, so a pair
    of two hot owners may have several rows.
    """
    spark = cells.sparkSession
    limit = matrix.members.light_degree
    fields = ("size", "owner", *cells.drop("size", *CELL_KEY, "reach").columns)
    partner_lists = with_larger_owners(
        cells.filter(F.col("reach").between(2, limit)).repartition("member"),
        "member",
        fields,
    )
    salted_key = F.hash(
        "owner",
        F.pmod(F.xxhash64("member"), F.ceil(F.col("size") / hot_key_rows(spark))),
    )
    partitioned = partner_lists.withColumn("home", salted_key).repartition(
        partition_count_for_rows(spark, matrix.members.count_pairs(limit)), "home"
    )
    return aggregate_co_ratings(
        _symmetrize_co_ratings(_explode_partners(partitioned), fields, "home").filter(
            condition
        ),
        "home",
        *OWNERS,
        *keys,
    ).drop("home")


def _build_requested_filters(requested: DataFrame) -> DataFrame:
    """Build a ``filter`` of larger partners for each smaller ``owner`` in the pairs from ``_orient_pairs``."""
    smaller_first = requested.selectExpr(
        "if(walk_first, owner_1, owner_2)", "if(walk_first, owner_2, owner_1)"
    )
    return build_partner_filters(smaller_first.toDF("owner", "partner"))


def _prefilter_sums(hosted_sums: DataFrame, requested: DataFrame) -> DataFrame:
    """Filter the materialized sums to the ``requested`` pairs, allowing a few false positives.

    Only the filters are shuffled, and nothing is sorted.
    """
    filters = (
        _build_requested_filters(requested)
        .withColumnRenamed("owner", "host")
        .hint("shuffle_hash")
    )
    with_partner = hosted_sums.withColumn(
        "partner", F.expr("if(host = owner_1, owner_2, owner_1)")
    )
    return (
        with_partner.join(filters, "host")
        .filter(may_be_partner("partner"))
        .select(*OWNERS, *SUM_COLUMNS)
    )


def _prefilter_terms(
    matrix: HistoryMatrix, requested: DataFrame, condition: Column
) -> DataFrame:
    """Compute the light members' terms for the ``requested`` pairs, allowing a few false positives.

    The requested pairs may be too large to broadcast, and a popular owner's filter too large to replicate to
    all its cells, so each pair is assigned to its smaller owner. Each cell carries arrays of its member's larger
    owners and is joined to its owner's filter; only pairs that pass the filter are expanded into co-ratings. The
    largest owners have the shortest arrays, and owners with no requested pair are skipped.
    """
    filters = _build_requested_filters(requested)
    fields = ("size", "owner", "stars", "deviation")
    light_cells = matrix.histories.filter(
        F.col("reach").between(2, matrix.members.light_degree)
    )
    with_filters = lookup_join(
        with_larger_owners(light_cells, "user_id", fields),
        filters,
        "owner",
        "inner",
        matrix.owners.has_hot,
    )
    candidates = _explode_partners(with_filters).filter(may_be_partner("partner"))
    return compute_sum_terms(
        _symmetrize_co_ratings(candidates, fields).filter(condition), *OWNERS
    )


def requested_pair_sums(
    matrix: HistoryMatrix,
    requested: DataFrame,
    condition: Column,
    light_sums: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``SUM_COLUMNS`` for the ``requested`` pairs, each given as two owners and their sizes.

    See ``all_pair_sums`` for ``condition`` and ``light_sums``. The result may include a few extra pairs
    whose sums omit the heavy members, so use it only to look up requested pairs.
    """
    requested = requested.filter(F.col("owner_1") != F.col("owner_2"))
    is_hosted = light_sums is not None and "host" in light_sums.columns
    prefilter_only = (light_sums is None or is_hosted) and not matrix.members.has_heavy
    requested = (
        _orient_pairs(requested) if prefilter_only else _deduplicate_pairs(requested)
    )
    if light_sums is None:
        terms = _prefilter_terms(matrix, requested, condition)
    elif is_hosted:
        terms = _prefilter_sums(light_sums, requested)
    else:
        # Materialize the small requested subset to release the shuffle of all sums before scoring starts its own.
        terms = materialize(light_sums.join(requested, list(OWNERS), "left_semi"))
    if matrix.members.has_heavy:
        terms = terms.unionByName(
            compute_sum_terms(
                _look_up_co_ratings(requested, matrix.heavy_cells).filter(condition),
                *OWNERS,
            )
        )
    return terms if is_hosted and prefilter_only else aggregate_terms(terms)


def overlapping_pair_sums(
    matrix: Matrix, min_common: int, requested_cells: DataFrame
) -> DataFrame:
    """The ``SUMS`` of pairs ``owner_1 < owner_2`` with at least ``min_common`` common members.

    ``asked`` holds cells with their ``reach``. The result has at least every such pair in which one owner
    asks about a member of the other.
    """
    limit = matrix.members.light_degree
    cells = materialize(
        flag_presence(
            matrix.cells.drop("stars", "mean"), requested_cells, "owner", "asks"
        )
    )
    is_requested = (F.col("asks_1") | F.col("asks_2")) & (
        F.col("owner_1") < F.col("owner_2")
    )
    has_min_overlap = F.col("n_common") >= min_common

    def aggregate_light_sums(df: DataFrame, *keys: str) -> DataFrame:
        sums = _light_sums(matrix, df, is_requested, *keys)
        return aggregate_terms(sums) if matrix.owners.has_hot else sums

    if not matrix.members.has_heavy:
        return aggregate_light_sums(cells).filter(has_min_overlap)

    # From here on, an owner's size counts only its heavy members.
    heavy_cells = materialize(cells.filter(F.col("reach") > limit).drop("size"))
    sizes, metrics = materialize_observed(
        heavy_cells.groupBy("owner").agg(F.count("*").alias("size")), most=F.max("size")
    )
    with_heavy_counts = lookup_join(
        cells, sizes.toDF("owner", "n_heavy"), "owner"
    ).fillna(0, ["n_heavy"])
    light_sums = aggregate_light_sums(with_heavy_counts, "n_heavy_1", "n_heavy_2").toDF(
        *OWNERS, *SIZE_COLUMNS, *SUM_COLUMNS
    )
    candidate_sums = materialize(
        light_sums.filter(F.col("n_common") + F.least(*SIZE_COLUMNS) >= min_common)
    )
    candidates = candidate_sums.select(*OWNERS, *SIZE_COLUMNS)
    if metrics["most"] >= min_common:
        eligible_owners = sizes.filter(F.col("size") >= min_common)
        eligible_cells = (
            lookup_join(
                df.select(*CELL_KEY, "reach"), eligible_owners, "owner", "inner"
            )
            for df in (cells, requested_cells)
        )
        candidates = candidates.unionByName(
            _heavy_member_candidates(
                *map(materialize, eligible_cells), limit, min_common
            )
        )
    candidates = _deduplicate_pairs(candidates.filter(F.least(*SIZE_COLUMNS) > 0))
    heavy_terms = compute_sum_terms(
        _look_up_co_ratings(candidates, heavy_cells), *OWNERS
    )
    return aggregate_terms(
        candidate_sums.drop(*SIZE_COLUMNS).unionByName(heavy_terms)
    ).filter(has_min_overlap)


def _heavy_member_candidates(
    cells: DataFrame, requested_cells: DataFrame, light_degree: int, min_common: int
) -> DataFrame:
    """Generate candidate pairs, with their sizes, that may reach ``min_common`` through heavy members alone.

    Each requesting owner uses whichever of two strategies scans fewer postings. The first probes the requested
    members, since the other owner must have one of them. The second uses prefix filtering: a qualifying pair still
    shares a heavy member after each owner drops its ``min_common - 1`` most popular ones.
    """
    heavy_cells = cells.filter(F.col("reach") > light_degree)
    most_popular = top_per_group(
        heavy_cells, "owner", [F.desc("reach"), "member"], min_common - 1
    )
    prefixes = materialize(
        heavy_cells.join(most_popular, list(CELL_KEY), "left_anti")
    ).withColumn("by_request", F.lit(False))
    probe_options = prefixes.unionByName(
        requested_cells.withColumn("by_request", F.lit(True))
    )
    request_cost, prefix_cost = (
        F.sum(F.when(F.col("by_request") == flag, F.col("reach")))
        for flag in (True, False)
    )
    strategies = probe_options.groupBy("owner").agg(
        (request_cost < prefix_cost).alias("by_request")
    )
    probes = materialize(
        lookup_join(probe_options, strategies, ["owner", "by_request"], "left_semi")
    )
    postings = prefixes.unionByName(cells.withColumn("by_request", F.lit(True)))
    keys = ["member", "by_request"]
    pairs = tiled_join(
        suffix_columns(probes, "_1", keys), suffix_columns(postings, "_2", keys), keys
    )
    return pairs.filter(F.col("owner_1") != F.col("owner_2")).select(
        *canonical_pair_columns("owner", "size")
    )
