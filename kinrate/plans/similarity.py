"""Queries that compare businesses by their raters, and users by the businesses they rated.

All queries use Jaccard similarity (intersection over union). Star values and duplicate ratings do not affect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.jobs.listings import merge_listings
from kinrate.jobs.signatures import SignatureStore
from kinrate.operators import grouping, lsh, overlap, set_join
from kinrate.operators.matrix import build_link_matrix
from kinrate.operators.sets import (
    as_business_pairs,
    to_audience_links,
    histories,
    signatures,
)
from kinrate.plans.definitions import GROUPED, LINKS, SHARED_AUDIENCES, USABLE
from kinrate.runtime.scratch import keeps_only_its_result, materialize, scratch_path
from kinrate.sources.tables import read_table

BAND_LAYOUTS = (50, 25, 20, 10)
N_NEAREST = 10
MIN_COMMON_BUSINESSES = 3


def _read_audience_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_audience_links(read_table(spark, data_dir, "ratings"))


@keeps_only_its_result
def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with a similarity of at least 0.5, using MinHash LSH and exact verification."""
    return as_business_pairs(
        lsh.similar_pairs(_read_audience_links(spark, data_dir)), "similarity"
    )


SIMILAR_BUSINESSES_SQL = f"""
WITH {LINKS}, {SHARED_AUDIENCES}
SELECT business_id_1, business_id_2, similarity FROM shared_audiences
WHERE business_id_1 < business_id_2 AND similarity >= 0.5
"""


@keeps_only_its_result
def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs with a similarity of at least 0.5, as the exact baseline for MinHash LSH."""
    return as_business_pairs(
        set_join.exact_pairs(_read_audience_links(spark, data_dir)),
        "n_common",
        "n_union",
        "similarity",
    )


SIMILAR_BUSINESSES_EXACT_SQL = f"""
WITH {LINKS}, {SHARED_AUDIENCES}
SELECT * FROM shared_audiences WHERE business_id_1 < business_id_2 AND similarity >= 0.5
"""


@keeps_only_its_result
def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of users with three or more businesses in common and a similarity of at least 0.5."""
    links = histories(read_table(spark, data_dir, "ratings"))
    pairs = set_join.exact_pairs(
        links, set_join.SimilarityCriteria(min_common=MIN_COMMON_BUSINESSES)
    )
    return pairs.drop("n_union").withColumnsRenamed(
        {"owner_1": "user_id_1", "owner_2": "user_id_2"}
    )


SIMILAR_USERS_SQL = f"""
WITH {LINKS},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM links QUALIFY n >= 3)
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
WHERE a.n <= 2 * b.n AND b.n <= 2 * a.n
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING n_common >= 3 AND similarity >= 0.5
"""


@keeps_only_its_result
def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of businesses with similar audiences, such as duplicate listings."""
    groups = grouping.similar_groups(_read_audience_links(spark, data_dir))
    return groups.withColumnsRenamed(
        {"owner": "business_id", "group_members": "group_raters"}
    )


SIMILAR_BUSINESS_GROUPS_SQL = f"""
WITH RECURSIVE {LINKS}, {SHARED_AUDIENCES}, {GROUPED},
figures AS (
    SELECT group_id, count(DISTINCT business_id) AS group_size, count(DISTINCT user_id) AS group_raters
    FROM grouped JOIN links USING (business_id) GROUP BY group_id
)
SELECT business_id, group_id, group_size, group_raters FROM grouped JOIN figures USING (group_id)
"""


def merge_duplicate_listings(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Merge each group of similar businesses under its smallest ID, and store the ID mapping and latest ratings."""
    return merge_listings(
        read_table(spark, data_dir, "ratings"),
        store_path or scratch_path(spark, "listings"),
    )


MERGE_DUPLICATE_LISTINGS_SQL = f"""
WITH RECURSIVE {LINKS}, {SHARED_AUDIENCES}, {GROUPED}, {USABLE}
SELECT user_id, coalesce(group_id, u.business_id) AS business_id, max(u.seq) AS seq, arg_max(stars, u.seq) AS stars,
       arg_max(u.business_id, u.seq) AS source_business_id, count(*) AS n_ratings,
       count(DISTINCT u.business_id) AS n_listings
FROM usable u LEFT JOIN grouped g ON g.business_id = u.business_id GROUP BY 1, 2
"""


def minhash_signatures(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute a 100-value MinHash signature of each business's raters and store it with its hash settings."""
    store = SignatureStore(spark, store_path or scratch_path(spark, "signatures"))
    return store.add(read_table(spark, data_dir, "ratings"))


@keeps_only_its_result
def estimated_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose signatures match in at least half their positions, without exact verification."""
    return as_business_pairs(
        lsh.estimated_pairs(
            materialize(signatures(_read_audience_links(spark, data_dir)))
        ),
        "estimate",
    )


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign businesses to LSH buckets for each of 50 bands, excluding singleton buckets."""
    buckets = lsh.shared_buckets(
        materialize(signatures(_read_audience_links(spark, data_dir)))
    )
    return buckets.withColumnRenamed("owner", "business_id")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every LSH candidate pair with its exact similarity, without applying a threshold."""
    return as_business_pairs(
        lsh.candidate_pairs(_read_audience_links(spark, data_dir)),
        "n_bands",
        "similarity",
    )


@keeps_only_its_result
def lsh_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four band layouts by candidate count and similar pairs found, to trade off cost against recall."""
    return lsh.compare_band_layouts(_read_audience_links(spark, data_dir), BAND_LAYOUTS)


@keeps_only_its_result
def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business pairs in similarity bins of width 0.1, to help choose a threshold."""
    matrix = build_link_matrix(read_table(spark, data_dir, "ratings"))
    return overlap.similarity_histogram(matrix).withColumnRenamed("step", "tenth")


SIMILARITY_HISTOGRAM_SQL = f"""
WITH {LINKS}, {SHARED_AUDIENCES},
counts AS (
    SELECT 10 * n_common // n_union AS tenth, count(*) AS n FROM shared_audiences
    WHERE business_id_1 < business_id_2 GROUP BY ALL
)
SELECT tenth::INT AS tenth, coalesce(n, 0) AS n_pairs,
       (sum(coalesce(n, 0)) OVER (ORDER BY tenth DESC))::BIGINT AS n_at_least
FROM range(11) t(tenth) LEFT JOIN counts USING (tenth)
"""


@keeps_only_its_result
def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten nearest neighbors by similarity, for item-to-item recommendations."""
    matrix = build_link_matrix(read_table(spark, data_dir, "ratings"))
    neighbors = overlap.nearest_neighbors(matrix, N_NEAREST)
    return matrix.owners.decode(
        neighbors, business_id="owner", neighbor_id="neighbor"
    ).select(
        "business_id",
        F.col("rank").alias("neighbor_rank"),
        "neighbor_id",
        "n_common",
        "similarity",
    )


NEAREST_BUSINESSES_SQL = f"""
WITH {LINKS}, {SHARED_AUDIENCES}
SELECT business_id_1 AS business_id,
       (row_number() OVER (PARTITION BY business_id_1 ORDER BY similarity DESC, business_id_2))::INT AS neighbor_rank,
       business_id_2 AS neighbor_id, n_common, similarity
FROM shared_audiences QUALIFY neighbor_rank <= 10
"""
