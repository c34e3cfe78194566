"""Common table expressions shared by the queries' SQL definitions."""

LINKS = """
links AS (
    SELECT DISTINCT user_id, business_id FROM ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

LINKS_WITH_FEED = """
links AS (
    SELECT * FROM (SELECT user_id, business_id FROM ratings UNION SELECT user_id, business_id FROM rating_feed)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

# Requires `links`. All ordered pairs of distinct businesses that share a rater.
SHARED_AUDIENCES = """
sized_links AS (SELECT user_id, business_id, count(*) OVER (PARTITION BY business_id) AS n FROM links),
shared_audiences AS (
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS n_common,
           a.n + b.n - count(*) AS n_union, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sized_links a JOIN sized_links b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.n, b.n
)"""

# Requires `shared_audiences` and WITH RECURSIVE. Labels each business that has a similar business
# with the minimum id in its connected component.
GROUPED = """
ties AS MATERIALIZED (SELECT business_id_1, business_id_2 FROM shared_audiences WHERE similarity >= 0.5),
reachable(business_id, reached) AS (
    SELECT business_id_1, business_id_1 FROM ties
    UNION
    SELECT r.business_id, t.business_id_2 FROM reachable r JOIN ties t ON t.business_id_1 = r.reached
),
grouped AS (SELECT business_id, min(reached) AS group_id FROM reachable GROUP BY business_id)"""

IS_USABLE = "user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5"

USABLE = f"usable AS (SELECT * FROM ratings WHERE {IS_USABLE})"

USABLE_EVENTS = (
    f"usable_events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})"
)

# Variant of `usable` that appends the feed events after the historical ratings.
USABLE_WITH_FEED = f"""
{USABLE_EVENTS},
usable AS (
    SELECT * FROM ratings WHERE {IS_USABLE}
    UNION ALL
    SELECT (SELECT coalesce(max(seq), 0) FROM ratings) + row_number() OVER (ORDER BY rated_at NULLS FIRST, event_id),
           user_id, business_id, stars
    FROM usable_events
)"""

# Requires `usable_events`.
LATEST_EVENTS = """
latest_events AS (
    SELECT * FROM usable_events
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
)"""

# Requires `usable`.
CELLS = "cells AS (SELECT user_id, business_id, arg_max(stars, seq) AS stars FROM usable GROUP BY ALL)"

# Requires `usable`.
MEANS = """
business_means AS (SELECT business_id, count(*) AS n, sum(stars) AS total, avg(stars) AS mean FROM usable GROUP BY ALL),
user_means AS (SELECT user_id, count(*) AS n, sum(stars) AS total, avg(stars) AS mean FROM usable GROUP BY ALL)"""

# Requires `cells` and `business_means`. Deviations are scaled by the count to avoid rounding error.
CENTERED = """
centered AS (
    SELECT user_id, business_id, stars, mean, stars * n - total AS x FROM cells JOIN business_means USING (business_id)
)"""

CORRELATION = """
CASE WHEN sum(a.x * a.x) * sum(b.x * b.x) = 0 THEN 1 ELSE sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) END"""

# Requires `centered`.
WEIGHTS = f"""
weights AS (
    SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n_common, {CORRELATION} AS weight
    FROM centered a JOIN centered b USING (user_id) GROUP BY a.business_id, b.business_id
)"""

ONE_STAR_WEIGHTS = f"""
weights AS (
    SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n_common, {CORRELATION} AS weight
    FROM centered a JOIN centered b USING (user_id) WHERE b.stars = 1 GROUP BY a.business_id, b.business_id
)"""

# Requires `requests`, `centered`, `weights` and the MEANS CTEs.
NEIGHBORS = """
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY round(weight, 9) DESC, neighbor_id) AS neighbor_rank
    FROM (
        SELECT r.seq, h.business_id AS neighbor_id, h.stars,
               coalesce(w.weight, least(m.mean, h.mean) / greatest(m.mean, h.mean)) AS weight
        FROM requests r
        JOIN business_means m ON m.business_id = r.business_id
        JOIN centered h ON h.user_id = r.user_id
        LEFT JOIN weights w ON w.business_id = r.business_id AND w.neighbor_id = h.business_id
    )
    WHERE weight > 0
)"""

# Requires `neighbors`.
SCORES = """
scores AS (
    SELECT seq, count(*) AS n_neighbors, sum(weight * stars) / sum(weight) AS score FROM neighbors GROUP BY seq
)"""

# Requires `requests`, `scores` and the MEANS CTEs.
ANSWERS = """
answers AS (
    SELECT r.*, coalesce(s.n_neighbors, 0) AS n_neighbors, coalesce(s.score, b.mean, u.mean) AS prediction,
           CASE WHEN s.score IS NOT NULL THEN 'neighbors' WHEN b.mean IS NOT NULL THEN 'business_mean'
                WHEN u.mean IS NOT NULL THEN 'user_mean' ELSE 'none' END AS basis
    FROM requests r
    LEFT JOIN scores s ON s.seq = r.seq
    LEFT JOIN business_means b ON b.business_id = r.business_id
    LEFT JOIN user_means u ON u.user_id = r.user_id
)"""

STORED_INPUTS = f"{USABLE}, requests AS (SELECT * FROM rating_requests)"

# Requires `usable` and `requests`; the final CTE is `answers`.
ITEM_CF = f"{CELLS}, {MEANS}, {CENTERED}, {WEIGHTS}, {NEIGHBORS}, {SCORES}, {ANSWERS}"

PROFILES = """
users AS (
    SELECT * FROM user_profiles WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
),
businesses AS (
    SELECT * FROM business_profiles WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
)"""

# The latest valid record for each user and business in the raw JSON Lines dumps.
DELIVERED_USERS = """
user_objects AS (SELECT seq, CASE WHEN json_valid(line) THEN line END AS object FROM user_lines),
delivered AS (
    SELECT object ->> 'user_id' AS user_id,
           try_cast(object ->> 'useful' AS BIGINT) AS useful,
           try_cast(object ->> 'compliment_hot' AS BIGINT) AS compliment_hot,
           try_cast(object ->> 'fans' AS BIGINT) AS fans,
           try_cast(object ->> 'review_count' AS BIGINT) AS review_count,
           try_cast(object ->> 'average_stars' AS DOUBLE) AS average_stars, seq
    FROM user_objects
    WHERE json_type(object, 'user_id') = 'VARCHAR'
      AND json_type(object, 'useful') LIKE '%BIGINT' AND json_type(object, 'compliment_hot') LIKE '%BIGINT'
      AND json_type(object, 'fans') LIKE '%BIGINT' AND json_type(object, 'review_count') LIKE '%BIGINT'
      AND json_type(object, 'average_stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
)"""

DELIVERED_BUSINESSES = """
business_objects AS (SELECT seq, CASE WHEN json_valid(line) THEN line END AS object FROM business_lines),
delivered AS (
    SELECT object ->> 'business_id' AS business_id,
           try_cast(object ->> 'review_count' AS BIGINT) AS review_count,
           try_cast(object ->> 'stars' AS DOUBLE) AS stars, seq
    FROM business_objects
    WHERE json_type(object, 'business_id') = 'VARCHAR' AND json_type(object, 'review_count') LIKE '%BIGINT'
      AND json_type(object, 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
)"""
