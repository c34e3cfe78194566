"""Cluster owners into connected components of the set similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.operators.graph import connected_components
from kinrate.operators.joins import lookup_join
from kinrate.operators.set_join import (
    THRESHOLD,
    SimilarityCriteria,
    prefix_candidates,
    verify_candidates,
)
from kinrate.operators.sets import OWNERS, SetFamily
from kinrate.runtime.scratch import materialize


def cluster_similar_owners(
    family: SetFamily, threshold: float = THRESHOLD
) -> DataFrame:
    """Assign each ``owner`` that is similar to another a ``group_id``, the smallest owner in its connected component.

    Each duplicate set is linked to its original by a single edge, so the edge count grows linearly
    rather than quadratically with the number of identical sets.
    """
    criteria = SimilarityCriteria(threshold)
    similar_pairs = verify_candidates(
        family, prefix_candidates(family, family.copies.originals, criteria), criteria
    )
    edges = similar_pairs.select(*OWNERS).union(
        family.copies.table.select("original", "owner")
    )
    return connected_components(edges).toDF("owner", "group_id")


def similar_groups(links: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``cluster_similar_owners`` with ``group_size`` and ``group_members`` (distinct members per group)."""
    family = SetFamily.build(links)
    clusters = materialize(cluster_similar_owners(family, threshold))
    sizes = clusters.groupBy("group_id").agg(F.count("*").alias("group_size"))
    member_counts = (
        family.links_of(clusters)
        .groupBy("group_id")
        .agg(F.count_distinct("member").alias("group_members"))
    )
    return lookup_join(
        clusters, sizes.join(member_counts, "group_id"), "group_id", "inner"
    )
