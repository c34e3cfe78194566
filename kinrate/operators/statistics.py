"""Views and statistics of the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.validity import PAIR, has_ids, is_valid_rating
from kinrate.operators.graph import k_core
from kinrate.operators.joins import lookup_join
from kinrate.operators.matrix import Matrix
from kinrate.operators.ranking import PAGE_SIZE, number_rows, paginate

SIDES = {"user": "user_id", "business": "business_id"}


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the stars of the latest valid rating for each user-business pair."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*PAIR)
        .agg(F.max_by("stars", "seq").alias("stars"))
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs, whether or not their stars are valid."""
    return ratings.filter(has_ids()).select(*PAIR).distinct()


def unpivot_entities(ratings: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into a user row and a business row, identified by ``side`` and ``entity_id``."""
    entities = (
        F.struct(F.lit(side).alias("side"), F.col(column).alias("entity_id"))
        for side, column in SIDES.items()
    )
    return ratings.select(F.inline(F.array(*entities)), *columns)


def rating_means(ratings: DataFrame, group_key: str) -> DataFrame:
    """Compute ``n_ratings``, ``n_partners`` and ``mean_stars`` per ``group_key``, including repeat ratings.

    ``n_partners`` is the distinct count of the other id column.
    """
    (other_key,) = set(PAIR) - {group_key}
    return (
        ratings.filter(is_valid_rating())
        .groupBy(group_key)
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct(other_key).alias("n_partners"),
            F.avg("stars").alias("mean_stars"),
        )
    )


def index_users(ratings: DataFrame) -> DataFrame:
    """Assign each rater a zero-based ``user_idx`` in id order and add the total count as ``n_users``."""
    users, n_users = number_rows(
        ratings.filter(has_ids()).select("user_id").distinct(), ["user_id"], "user_idx"
    )
    return users.withColumn("n_users", F.lit(n_users).cast("long"))


def encode_raters(ratings: DataFrame) -> DataFrame:
    """Return the binary interaction matrix in COO format: one ``business_id`` and ``user_idx`` per rated pair."""
    return lookup_join(rated_pairs(ratings), index_users(ratings), "user_id").select(
        "business_id", "user_idx"
    )


def rating_pages(
    ratings: DataFrame, group_key: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the current ratings per ``group_key``; each entry holds the other id and its stars."""
    (other_key,) = set(PAIR) - {group_key}
    return paginate(
        current_ratings(ratings),
        group_key,
        other_key,
        F.struct(other_key, "stars"),
        page_size,
    )


def degree_profile(ratings: DataFrame) -> DataFrame:
    """Build user and business degree histograms with power-of-two bins, including link and pair counts."""
    degrees = (
        unpivot_entities(rated_pairs(ratings))
        .groupBy("side", "entity_id")
        .agg(F.count("*").alias("degree"))
    )
    return degrees.groupBy(
        "side", F.expr("shiftleft(1L, length(bin(degree)) - 1)").alias("degree_from")
    ).agg(
        F.count("*").alias("n_ids"),
        F.max("degree").alias("max_degree"),
        F.sum("degree").alias("n_links"),
        F.sum(F.expr("degree * (degree - 1) div 2")).alias("n_pairs"),
    )


def dense_core(matrix: Matrix, min_degree: int) -> DataFrame:
    """Return current ratings in the k-core: the largest submatrix with at least ``min_degree`` ratings per id."""
    # Map owners to even node ids and members to odd ones so they don't collide in the bipartite graph.
    cells = matrix.cells.withColumns(
        {"even": F.col("owner") * 2, "odd": F.col("member") * 2 + 1}
    )
    core = k_core(cells.select("even", "odd"), min_degree)
    for node_column in ("even", "odd"):
        cells = lookup_join(cells, core.toDF(node_column), node_column, "left_semi")
    cells = matrix.owners.decode(cells, **{matrix.owners.id_column: "owner"})
    return matrix.members.decode(cells, **{matrix.members.id_column: "member"}).select(
        *PAIR, "stars"
    )
