"""Iterative graph algorithms. Each iteration is materialized, so losing an executor recomputes only one iteration."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.operators.joins import lookup_join
from kinrate.runtime.scratch import (
    discard,
    materialize,
    materialize_with_cleanup,
    materialize_observed,
)

PASSES_BEFORE_SHORTCUT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which contract a path of
    any length in a logarithmic number of iterations and never add edges. Self-loops are ignored.
    """
    src, dst = edges.columns
    stars = materialize(
        edges.filter(F.col(src) != F.col(dst)).select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
    )
    converged = False
    while not converged:
        contracted, metrics = materialize_observed(
            _small_star(_large_star(stars)), n_moved=F.count_if("moved")
        )
        discard(stars)
        stars = contracted
        converged = not metrics["n_moved"]
    return stars.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's lowest neighbor, if it has a lower one."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbors, "low").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of those neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_rewiring = F.col("low") != F.col("lowest")
    return (
        lookup_join(edges, min_neighbors, "high", "inner")
        .select(
            F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_rewiring).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return each ``node`` of the largest subgraph in which all nodes have at least ``k`` neighbors.

    ``edges`` must have two columns and list each edge once. Each iteration removes nodes with degree below
    ``k`` and decrements their neighbors' degrees. Only the degrees are rewritten, not the edges.
    """
    src, dst = edges.columns
    arcs = edges.toDF("node", "neighbor").union(edges.select(dst, src))
    n_low_degree = F.count_if(F.col("degree") < k)
    degrees, metrics = materialize_observed(
        arcs.groupBy("node").agg(F.count("*").alias("degree")), n_short=n_low_degree
    )
    n_iterations = 0
    while metrics["n_short"]:
        n_iterations += 1
        updated = degrees
        if not n_iterations % PASSES_BEFORE_SHORTCUT:
            updated = materialize_with_cleanup(
                edges.sparkSession, partial(_propagate_removals, arcs, degrees, k)
            )
        # Materialize the few low-degree nodes so the planner sees their size and avoids shuffling the arcs.
        low_degree = materialize(updated.filter(F.col("degree") < k))
        remaining, metrics = materialize_observed(
            _drop_low_degree_nodes(arcs, updated, low_degree, k), n_short=n_low_degree
        )
        for stale_df in {degrees, updated, low_degree}:
            discard(stale_df)
        degrees = remaining
    return degrees.select("node")


def _drop_low_degree_nodes(
    arcs: DataFrame, degrees: DataFrame, short: DataFrame, k: int
) -> DataFrame:
    decrements = (
        lookup_join(arcs, short, "node", "left_semi")
        .groupBy(F.col("neighbor").alias("node"))
        .agg(F.count("*").alias("lost"))
    )
    degree = F.col("degree") - F.zeroifnull("lost")
    return (
        degrees.filter(F.col("degree") >= k)
        .join(decrements, "node", "left")
        .select("node", degree.alias("degree"))
    )


def _propagate_removals(arcs: DataFrame, degrees: DataFrame, k: int) -> DataFrame:
    """Set the degree to zero for nodes that cascading removals are guaranteed to reach.

    A node of degree exactly ``k`` is removed as soon as any neighbor is, so a connected component of such
    nodes is removed as a whole. Finding the component saves one iteration per hop of the cascade.
    """
    at_risk = degrees.filter(F.col("degree") <= k)
    subgraph = lookup_join(
        arcs.filter(F.col("node") < F.col("neighbor")), at_risk, "node", "left_semi"
    )
    subgraph = lookup_join(
        subgraph, at_risk.withColumnRenamed("node", "neighbor"), "neighbor", "left_semi"
    )
    components = materialize(connected_components(subgraph))
    removed_components = (
        components.join(degrees.filter(F.col("degree") < k), "node")
        .select("component")
        .distinct()
    )
    removed_nodes = lookup_join(
        components, removed_components, "component", "left_semi"
    )
    degree = F.when(F.col("component").isNull(), F.col("degree")).otherwise(0)
    return degrees.join(removed_nodes, "node", "left").select(
        "node", degree.alias("degree")
    )
