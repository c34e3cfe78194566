"""Queries that profile the rating history and export the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.jobs.audiences import AudienceStore
from kinrate.operators import quality, statistics
from kinrate.operators.matrix import build_rating_matrix
from kinrate.operators.ranking import paginate
from kinrate.plans.definitions import CELLS, LINKS, USABLE
from kinrate.runtime.scratch import keeps_only_its_result, scratch_path
from kinrate.sources.tables import INPUT_TABLES, read_table, read_tables

CORE_DEGREE = 5


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null IDs, duplicate keys, invalid values and missing profiles in the four input tables."""
    return quality.quality_report(*read_tables(spark, data_dir, *INPUT_TABLES))


INPUT_QUALITY_REPORT_SQL = """
WITH pair_rows AS (
    SELECT 'ratings' AS table_name, user_id, business_id, stars IS NULL OR stars NOT BETWEEN 1 AND 5 AS bad FROM ratings
    UNION ALL
    SELECT 'rating_requests', user_id, business_id, stars NOT BETWEEN 1 AND 5 FROM rating_requests
),
checked AS (
    SELECT table_name, length(user_id) || ':' || user_id || business_id AS key, bad,
           user_id IS NOT NULL AND NOT EXISTS (FROM user_profiles p WHERE p.user_id = r.user_id) AS no_user,
           business_id IS NOT NULL
               AND NOT EXISTS (FROM business_profiles p WHERE p.business_id = r.business_id) AS no_business
    FROM pair_rows r
    UNION ALL
    SELECT 'user_profiles', user_id,
           useful IS NULL OR compliment_hot IS NULL OR fans IS NULL OR review_count IS NULL
               OR isfinite(average_stars) IS NOT TRUE, false, false
    FROM user_profiles
    UNION ALL
    SELECT 'business_profiles', business_id, review_count IS NULL OR isfinite(stars) IS NOT TRUE, false, false
    FROM business_profiles
)
SELECT t.table_name, count(c.table_name) AS n_rows, count(c.table_name) - count(key) AS n_null_key,
       count(key) - count(DISTINCT key) AS n_repeats, count(*) FILTER (bad) AS n_bad_values,
       count(*) FILTER (no_user) AS n_no_user_profile, count(*) FILTER (no_business) AS n_no_business_profile
FROM (VALUES ('ratings'), ('rating_requests'), ('user_profiles'), ('business_profiles')) t(table_name)
LEFT JOIN checked c ON c.table_name = t.table_name
GROUP BY t.table_name
"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warm-start, cold-start, already rated and missing-profile requests to estimate fallback usage."""
    return quality.coverage(*read_tables(spark, data_dir, *INPUT_TABLES))


REQUEST_COVERAGE_SQL = f"""
WITH {USABLE},
flagged AS (
    SELECT EXISTS (FROM usable u WHERE u.user_id = r.user_id) AS user_known,
           EXISTS (FROM usable u WHERE u.business_id = r.business_id) AS business_known,
           EXISTS (FROM usable u WHERE u.user_id = r.user_id AND u.business_id = r.business_id) AS already_rated,
           EXISTS (FROM user_profiles p WHERE p.user_id = r.user_id)
               AND EXISTS (FROM business_profiles p WHERE p.business_id = r.business_id) AS has_profiles
    FROM rating_requests r
)
SELECT *, count(*) AS n_requests, count(*) / (SELECT count(*) FROM rating_requests) AS share
FROM flagged GROUP BY user_known, business_known, already_rated, has_profiles
"""


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rater a zero-based row index in the rating matrix, ordered by user ID."""
    return statistics.index_users(read_table(spark, data_dir, "ratings"))


USER_INDEX_SQL = f"""
WITH {LINKS}
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx, count(*) OVER () AS n_users
FROM (SELECT DISTINCT user_id FROM links)
"""


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the binary interaction matrix in coordinate (COO) format: one row per business and rater index."""
    return statistics.encode_raters(read_table(spark, data_dir, "ratings"))


ENCODED_RATINGS_SQL = f"""
WITH {LINKS} SELECT business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM links
"""


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted indexes of each business's raters, in pages of 1,000."""
    pages = paginate(
        encoded_ratings(spark, data_dir), "business_id", "user_idx", F.col("user_idx")
    )
    return pages.toDF("business_id", "page_no", "user_idxs", "n_raters")


BUSINESS_RATER_SETS_SQL = f"""
SELECT business_id, page_no, list(user_idx ORDER BY user_idx) AS user_idxs, n_raters
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY business_id ORDER BY user_idx) - 1) // 1000)::INT AS page_no,
           count(*) OVER (PARTITION BY business_id) AS n_raters
    FROM ({ENCODED_RATINGS_SQL})
)
GROUP BY ALL
"""


def user_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's latest ratings into a single row, sorted by business ID.

    Use ``user_rating_pages`` if a user's history may be too large for one row.
    """
    sorted_ratings = F.sort_array(F.collect_list(F.struct("business_id", "stars")))
    latest_ratings = statistics.current_ratings(read_table(spark, data_dir, "ratings"))
    return latest_ratings.groupBy("user_id").agg(
        F.count("*").alias("n_businesses"), sorted_ratings.alias("rated")
    )


USER_RATING_MAPS_SQL = f"""
WITH {USABLE}, {CELLS}
SELECT user_id, count(*) AS n_businesses, list(struct_pack(business_id, stars) ORDER BY business_id) AS rated
FROM cells GROUP BY user_id
"""


def user_rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest ratings sorted by business ID, in pages of 1,000 to bound row size."""
    pages = statistics.rating_pages(read_table(spark, data_dir, "ratings"), "user_id")
    return pages.selectExpr(
        "user_id", "page_no", "group_size AS n_businesses", "entries AS rated"
    )


USER_RATING_PAGES_SQL = f"""
WITH {USABLE}, {CELLS}
SELECT user_id, page_no, n_businesses, list(struct_pack(business_id, stars) ORDER BY business_id) AS rated
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY user_id ORDER BY business_id) - 1) // 1000)::INT AS page_no,
           count(*) OVER (PARTITION BY user_id) AS n_businesses
    FROM cells
)
GROUP BY user_id, page_no, n_businesses
"""


def business_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's latest ratings sorted by user ID, in pages of 1,000."""
    pages = statistics.rating_pages(
        read_table(spark, data_dir, "ratings"), "business_id"
    )
    return pages.selectExpr(
        "business_id", "page_no", "group_size AS n_raters", "entries AS raters"
    )


BUSINESS_RATING_MAPS_SQL = f"""
WITH {USABLE}, {CELLS}
SELECT business_id, page_no, n_raters, list(struct_pack(user_id, stars) ORDER BY user_id) AS raters
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000)::INT AS page_no,
           count(*) OVER (PARTITION BY business_id) AS n_raters
    FROM cells
)
GROUP BY business_id, page_no, n_raters
"""


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, the fallback prediction for unrated businesses."""
    means = statistics.rating_means(read_table(spark, data_dir, "ratings"), "user_id")
    return means.withColumnRenamed("n_partners", "n_businesses")


USER_RATING_MEANS_SQL = f"""
WITH {USABLE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses, avg(stars) AS mean_stars
FROM usable GROUP BY user_id
"""


def business_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean rating, used to mean-center correlations and as the fallback for new users."""
    means = statistics.rating_means(
        read_table(spark, data_dir, "ratings"), "business_id"
    )
    return means.withColumnRenamed("n_partners", "n_users")


BUSINESS_RATING_MEANS_SQL = f"""
WITH {USABLE}
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(stars) AS mean_stars
FROM usable GROUP BY business_id
"""


def rating_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the matrix's sparsity and skew, including how many pairs high-degree IDs would generate."""
    return statistics.degree_profile(read_table(spark, data_dir, "ratings"))


RATING_DEGREE_PROFILE_SQL = f"""
WITH {LINKS},
degrees AS (
    SELECT 'user' AS side, count(*) AS d FROM links GROUP BY user_id
    UNION ALL
    SELECT 'business', count(*) FROM links GROUP BY business_id
)
SELECT side, (2 ** floor(log2(d)))::BIGINT AS degree_from, count(*) AS n_ids, max(d) AS max_degree,
       sum(d)::BIGINT AS n_links, sum(d * (d - 1) // 2)::BIGINT AS n_pairs
FROM degrees GROUP BY ALL
"""


@keeps_only_its_result
def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest submatrix in which every user and business has at least five ratings."""
    return statistics.dense_core(
        build_rating_matrix(read_table(spark, data_dir, "ratings")), CORE_DEGREE
    )


def approx_audience_sizes(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Merge the rating feed into stored cardinality sketches and estimate distinct raters per business.

    The rating history is read only to initialize a new store.
    """
    store = AudienceStore(spark, store_path or scratch_path(spark, "sketches"))
    if store.table.is_new():
        store.add(read_table(spark, data_dir, "ratings"))
    store.add(read_table(spark, data_dir, "rating_feed"))
    return store.estimates()
