"""DuckDB SQL reference implementations for validating the deterministic model queries."""

from __future__ import annotations

from starcast.features.duckdb_sql import USABLE_RATINGS

CROSS_VALIDATION_FOLDS = f"""
WITH folded AS (
    SELECT line_no, stars, ntile(5) OVER (ORDER BY line_no) - 1 AS fold FROM ({USABLE_RATINGS})),
outside AS (
    SELECT fold, (SELECT avg(stars) FROM folded WHERE fold <> own.fold) AS mean_outside
    FROM (SELECT DISTINCT fold FROM folded) AS own)
SELECT fold::INT AS fold, count(*) AS test_rows,
       (SELECT count(*) FROM folded) - count(*) AS train_rows,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no, avg(stars) AS mean_stars,
       avg((stars - mean_outside) ^ 2) AS baseline_mse
FROM folded JOIN outside USING (fold) GROUP BY 1
"""

_OFFSET_STEPS = ", ".join(f"""
    business_{step} AS (
        SELECT business_id, sum(excess - user_offset) / (count(*) + 2) AS business_offset
        FROM rated JOIN user_{step - 1} USING (user_id) GROUP BY 1),
    user_{step} AS (
        SELECT user_id, sum(excess - business_offset) / (count(*) + 2) AS user_offset
        FROM rated JOIN business_{step} USING (business_id) GROUP BY 1)
    """ for step in range(1, 11))
OFFSET_BASELINE = f"""
WITH rated AS MATERIALIZED (
    SELECT *, stars - avg(stars) OVER () AS excess FROM train_ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL),
user_0 AS (SELECT DISTINCT user_id, 0 AS user_offset FROM rated),
{_OFFSET_STEPS}
SELECT *, (SELECT coalesce(avg(stars), 3) FROM rated) + user_offset + business_offset AS prediction
FROM (SELECT line_no, coalesce(user_offset, 0) AS user_offset,
             coalesce(business_offset, 0) AS business_offset
      FROM holdout_pairs
      LEFT JOIN user_10 USING (user_id) LEFT JOIN business_10 USING (business_id))
"""

SIMILAR_BUSINESSES = f"""
WITH scores AS (
    SELECT user_id, business_id, avg(stars) AS score FROM ({USABLE_RATINGS}) GROUP BY ALL),
pairs AS (
    SELECT own.business_id, other.business_id AS neighbour_id, count(*) AS common_raters,
           corr(own.score, other.score) AS similarity
    FROM scores AS own JOIN scores AS other USING (user_id)
    WHERE own.business_id <> other.business_id
    GROUP BY ALL
    HAVING count(*) >= 5 AND min(own.score) < max(own.score)
       AND min(other.score) < max(other.score))
SELECT business_id,
       CAST(row_number() OVER (
           PARTITION BY business_id
           ORDER BY round(similarity, 9) DESC, common_raters DESC, neighbour_id
       ) AS INTEGER) AS neighbour_rank,
       neighbour_id, common_raters, similarity
FROM pairs WHERE round(similarity, 9) > 0 QUALIFY neighbour_rank <= 10
"""
