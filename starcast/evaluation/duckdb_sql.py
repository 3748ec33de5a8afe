"""DuckDB SQL reference implementations used to independently verify the evaluation queries."""

from __future__ import annotations

from starcast.features.duckdb_sql import CATEGORY_MEMBERS, USABLE_RATINGS

PROFILE_BLEND = """
SELECT p.*, (coalesce(average_stars, 3) + coalesce(b.stars, 3)) / 2 AS prediction,
       prediction - p.stars AS error
FROM holdout_pairs AS p
LEFT JOIN user_profiles AS u ON p.user_id = u.user_id
LEFT JOIN businesses AS b ON p.business_id = b.business_id
"""

_LABELLED = f"FROM ({PROFILE_BLEND}) WHERE stars IS NOT NULL"
_RMSE = "sqrt(avg(error * error)) AS rmse"


def _nudged_prediction_sql(step: str) -> str:
    return f"""
    if(prediction - floor(prediction) < 0.5, greatest(prediction - {step}, floor(prediction)),
       least(prediction + {step}, ceil(prediction)))
    """


RMSE = f"""
SELECT count(*) AS pairs, count(error) AS labelled_pairs, {_RMSE}
FROM (SELECT if(isnan(error), NULL, error) AS error FROM ({PROFILE_BLEND}))
"""

ERROR_DISTRIBUTION = f"""
SELECT range::INT AS bucket, count(error) AS pairs,
       count(error) / nullif(sum(count(error)) OVER (), 0) AS share
FROM range(5)
LEFT JOIN (FROM ({PROFILE_BLEND}) WHERE isfinite(error)) ON range = least(floor(abs(error)), 4)
GROUP BY 1
"""

PREDICTION_NUDGE = f"SELECT line_no, prediction, {_nudged_prediction_sql('0.05')} AS nudged FROM ({PROFILE_BLEND})"

NUDGE_SWEEP = f"""
WITH errors AS (
    SELECT step_no, {_nudged_prediction_sql("step_no / 20")} - stars AS error
    FROM (SELECT prediction, stars, unnest(range(11)) AS step_no {_LABELLED}))
SELECT range::INT AS step_no, range / 20 AS step, count(error) AS pairs, {_RMSE},
       avg(abs(error)) AS mae
FROM range(11) LEFT JOIN errors ON range = errors.step_no GROUP BY range
"""

_YARDSTICKS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predictor, count(*) AS pairs,
           count(*) FILTER ({left_col} IS NULL OR {right_col} IS NULL) AS fallback_pairs,
           {_RMSE}, avg(abs(error)) AS mae
    FROM (SELECT *, (coalesce({left_col}, overall) + coalesce({right_col}, overall)) / 2 - stars AS error
          FROM known)
    """
    for name, left_col, right_col in (
        ("training_mean", "overall", "overall"),
        ("user_mean", "user_mean", "user_mean"),
        ("business_mean", "business_mean", "business_mean"),
        ("user_profile", "average_stars", "average_stars"),
        ("business_profile", "listed_stars", "listed_stars"),
        ("profile_blend", "average_stars", "listed_stars"),
    )
)
BASELINE_COMPARISON = f"""
WITH usable AS ({USABLE_RATINGS}),
known AS (
    SELECT p.stars, u.average_stars, b.stars AS listed_stars,
           (SELECT coalesce(avg(stars), 3) FROM usable) AS overall,
           (SELECT avg(stars) FROM usable WHERE user_id = p.user_id) AS user_mean,
           (SELECT avg(stars) FROM usable WHERE business_id = p.business_id) AS business_mean
    FROM holdout_pairs AS p
    LEFT JOIN user_profiles AS u ON p.user_id = u.user_id
    LEFT JOIN businesses AS b ON p.business_id = b.business_id
    WHERE p.stars IS NOT NULL)
{_YARDSTICKS}
"""

COLD_START_ERRORS = f"""
WITH usable AS ({USABLE_RATINGS})
SELECT CASE WHEN user_id IN (SELECT user_id FROM usable) THEN 'rated'
            WHEN user_id IN (SELECT user_id FROM user_profiles) THEN 'unrated'
            ELSE 'unknown' END AS user_state,
       CASE WHEN business_id IN (SELECT business_id FROM usable) THEN 'rated'
            WHEN business_id IN (SELECT business_id FROM businesses) THEN 'unrated'
            ELSE 'unknown' END AS business_state,
       count(*) AS pairs, count(stars) AS labelled_pairs, avg(stars) AS mean_stars,
       avg(prediction) FILTER (stars IS NOT NULL) AS mean_prediction, {_RMSE}
FROM ({PROFILE_BLEND}) GROUP BY 1, 2
"""

ERRORS_BY_CATEGORY = f"""
SELECT category, count(*) AS pairs, count(DISTINCT business_id) AS business_count,
       avg(stars) AS mean_stars, avg(prediction) AS mean_prediction, {_RMSE},
       count(*) FILTER (abs(error) >= 2) AS large_errors
FROM ({_LABELLED}) JOIN ({CATEGORY_MEMBERS}) USING (business_id) GROUP BY 1
"""

CALIBRATION_TABLE = f"""
SELECT floor(2 * prediction)::INT AS band, count(*) AS pairs, avg(prediction) AS mean_prediction,
       avg(stars) AS mean_stars, {_RMSE}, count(*) FILTER (prediction > stars) AS too_high,
       count(*) FILTER (prediction < stars) AS too_low
{_LABELLED} GROUP BY 1
"""
