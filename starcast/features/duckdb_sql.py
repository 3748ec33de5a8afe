"""DuckDB SQL reference implementations of the feature queries, used to cross-check their results.

Each statement expects the input tables to be registered as views of the same name.
"""

from __future__ import annotations

from starcast.features.attributes import MEALS, BOOLEAN_ATTRIBUTES
from starcast.features.columns import BUSINESS_FEATURES, CATEGORY_FLAGS, MODEL_FEATURES


def parse_decimal_sql(text: str) -> str:
    """Return SQL that parses the expression ``text`` as a decimal number, or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS DOUBLE), NULL)"
    )


def _clock_time_sql(part: int) -> str:
    return parse_decimal_sql(
        f"replace(trim(split_part(entry.value, '-', {part}), ' '), ':', '.')"
    )


USER_FEATURES = """
SELECT user_id, average_stars, review_count AS user_review_count, useful, funny, cool, fans,
       compliment_note, compliment_hot
FROM user_profiles
"""

BUSINESS_PROFILE = """
SELECT business_id, stars AS business_stars, review_count AS business_review_count, is_open,
       if(latitude IS NULL OR isnan(latitude), 0, latitude) AS latitude,
       if(longitude IS NULL OR isnan(longitude), 0, longitude) AS longitude
FROM businesses
"""

NON_EMPTY_FILTER = """
SELECT business_id, 'hours' AS field_name FROM businesses WHERE cardinality(hours) > 0
UNION ALL
SELECT business_id, 'categories' FROM businesses WHERE categories <> ''
"""

_YES_NO = ", ".join(
    f"if(lower(attributes['{key}']) = 'true', 1, 0)::DOUBLE AS {name}"
    for name, key in BOOLEAN_ATTRIBUTES.items()
)
ATTRIBUTE_FLAGS = f"""
SELECT business_id, {_YES_NO}, if(attributes['WiFi'] IN ('free', 'paid'), 1, 0)::DOUBLE AS wifi
FROM businesses
"""

_MEALS = ", ".join(
    f"if(contains(attributes['GoodForMeal'], '''{meal}'': True'), 1, 0)::DOUBLE AS {meal}"
    for meal in MEALS
)
MEAL_FLAGS = f"SELECT business_id, {_MEALS} FROM businesses"

_PRICE = parse_decimal_sql("trim(attributes['RestaurantsPriceRange2'], ' ')")
PRICE_RANGE = f"""
SELECT business_id, coalesce({_PRICE}, 2) AS price_range,
       if(attributes IS NULL, 0, {_PRICE}) AS price_range_raw
FROM businesses
"""

ALCOHOL = """
SELECT business_id,
       if(attributes IS NULL, NULL, coalesce(attributes['Alcohol'], 'false')) AS alcohol
FROM businesses
"""

ATTRIBUTE_COVERAGE = """
WITH entries AS (SELECT unnest(map_entries(attributes), recursive := true) FROM businesses),
counted AS (SELECT *, count(value) OVER (PARTITION BY key, value) AS uses FROM entries)
SELECT key AS attribute_key, count(*) AS business_count,
       count(*) / (SELECT count(*) FROM businesses) AS coverage,
       count(*) FILTER (lower(value) = 'true') AS true_count,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY uses DESC, value) AS top_value
FROM counted GROUP BY key
"""

HOURS_TABLE = f"""
SELECT business_id, (place - 1)::INT AS pos, entry.key AS day_name,
       {_clock_time_sql(1)} AS opens, {_clock_time_sql(2)} AS closes
FROM (SELECT business_id, unnest(map_entries(hours)) AS entry,
             generate_subscripts(map_entries(hours), 1) AS place
      FROM businesses)
"""

OPENING_IMPUTED = f"""
SELECT business_id, opening_mean,
       coalesce(opening_mean, sum(opening_mean) OVER () / count(*) OVER ()) AS opening_time
FROM businesses
LEFT JOIN (SELECT business_id, avg(opens) AS opening_mean FROM ({HOURS_TABLE}) GROUP BY 1)
USING (business_id)
"""

_TIE_RULE = "if(min(closes) > 6, max(closes), min(closes))"
CLOSING_MODE = f"""
WITH leaders AS (
    SELECT business_id, closes, min(pos) AS pos FROM ({HOURS_TABLE})
    WHERE closes IS NOT NULL GROUP BY 1, 2
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY business_id))
SELECT business_id, {_TIE_RULE} AS closing_mode, arg_min(closes, pos) AS closing_first_seen
FROM businesses LEFT JOIN leaders USING (business_id) GROUP BY 1
"""

CLOSING_IMPUTED = f"""
WITH own AS (SELECT business_id, closing_mode AS closes FROM ({CLOSING_MODE})),
commonest AS (
    SELECT closes FROM own WHERE closes <> 0 GROUP BY 1 QUALIFY count(*) = max(count(*)) OVER ())
SELECT business_id, coalesce(closes, (SELECT {_TIE_RULE} FROM commonest)) AS closing_time,
       closes IS NULL AS filled
FROM own
"""

DAYS_OPEN_IMPUTED = """
SELECT business_id, nullif(cardinality(hours), 0)::BIGINT AS days_listed,
       coalesce(days_listed, avg(days_listed) OVER ()) AS days_open
FROM businesses
"""

TRUE_HOURS_FEATURES = r"""
WITH parts AS (
    SELECT business_id,
           try_cast(regexp_extract(unnest(map_values(hours)),
                                   '^ *(\d\d?):(\d\d?) *- *(\d\d?):(\d\d?) *$',
                                   ['a', 'b', 'c', 'd'])
                    AS STRUCT(a INT, b INT, c INT, d INT)) AS t
    FROM businesses),
days AS (
    SELECT business_id, t.a + t.b / 60 AS opens, t.c + t.d / 60 AS closes FROM parts
    WHERE t.b < 60 AND t.d < 60 AND opens <= 24 AND closes <= 24)
SELECT business_id, count(opens) AS valid_days, count(*) FILTER (closes <= opens) AS wrapping_days,
       sum(closes - opens + if(closes <= opens, 24, 0)) AS weekly_hours,
       coalesce(avg(opens), avg(avg(opens)) OVER ()) AS opening_hour
FROM businesses LEFT JOIN days USING (business_id) GROUP BY 1
"""

_SPACE = r"[\s\v\x{85}\p{Z}]+"
_CATEGORY_PIECES = f"""
SELECT business_id, (place - 1)::INT AS pos, piece,
       regexp_replace(piece, '^{_SPACE}|{_SPACE}$', '', 'g') AS category
FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece,
             generate_subscripts(string_split(categories, ','), 1) AS place
      FROM businesses WHERE categories <> '')
"""
CATEGORY_TOKENS = f"SELECT business_id, pos, category FROM ({_CATEGORY_PIECES})"

CATEGORY_MEMBERS = f"""
SELECT DISTINCT business_id, category FROM ({_CATEGORY_PIECES}) WHERE category <> ''
"""

CATEGORY_COUNTS = (
    f"SELECT category, count(*) AS occurrences FROM ({CATEGORY_TOKENS}) GROUP BY 1"
)

TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY occurrences DESC, category))::INT AS category_rank, *
FROM ({CATEGORY_COUNTS}) QUALIFY category_rank <= {len(CATEGORY_FLAGS)}
"""


def _multi_hot_sql(join_col: str) -> str:
    flags = ", ".join(
        f"max(if(category_rank = {rank}, 1, 0)) AS {name}"
        for rank, name in enumerate(CATEGORY_FLAGS, start=1)
    )
    return f"""
    SELECT business_id, {flags}
    FROM businesses
    LEFT JOIN ({_CATEGORY_PIECES}) AS own USING (business_id)
    LEFT JOIN ({TOP_CATEGORIES}) AS top ON top.category = own.{join_col}
    GROUP BY 1
    """


CATEGORY_MULTI_HOT = _multi_hot_sql("piece")
CATEGORY_MULTI_HOT_TRIMMED = _multi_hot_sql("category")

EXACT_CATEGORY_REACH = f"""
SELECT category, count(*) AS rating_count, count(DISTINCT user_id) AS users
FROM train_ratings JOIN ({CATEGORY_MEMBERS}) USING (business_id)
WHERE user_id IS NOT NULL GROUP BY 1
"""

CURRENT_CHECKINS = """
SELECT *, count(*) OVER (PARTITION BY business_id) AS versions
FROM checkins WHERE business_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

LAST_PER_KEY = f"""
SELECT business_id, line_no, coalesce(cardinality(time_slots), 0)::BIGINT AS checkin_slots, versions
FROM ({CURRENT_CHECKINS})
"""

TIP_AND_PHOTO_COUNTS = """
SELECT business_id, coalesce(t.n, 0) AS tip_count, coalesce(p.n, 0) AS photo_count
FROM (SELECT business_id, count(*) AS n FROM tips GROUP BY 1) AS t
FULL JOIN (SELECT business_id, count(*) AS n FROM photos GROUP BY 1) AS p USING (business_id)
WHERE business_id IS NOT NULL
"""

ACTIVITY_LOOKUP = f"""
SELECT business_id, coalesce(checkin_slots, 0) AS checkin_slots,
       coalesce(tip_count, 0) AS tip_count, coalesce(photo_count, 0) AS photo_count
FROM businesses
LEFT JOIN ({LAST_PER_KEY}) USING (business_id)
LEFT JOIN ({TIP_AND_PHOTO_COUNTS}) USING (business_id)
"""

CHECKIN_WEEKDAY_PROFILE = f"""
WITH days AS (
    SELECT business_id, split_part(key, '-', 1) AS day_name, sum(value) AS visits,
           list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], day_name) AS day_no
    FROM (SELECT business_id, unnest(map_entries(time_slots), recursive := true)
          FROM ({CURRENT_CHECKINS}))
    WHERE value > 0 GROUP BY 1, 2)
SELECT business_id, count(day_no) AS active_days,
       coalesce(sum(visits), 0)::BIGINT AS total_checkins,
       first(day_name ORDER BY visits DESC, day_no) AS busiest_day,
       sum(if(day_no > 5, visits, 0)) / sum(visits) AS weekend_share
FROM businesses LEFT JOIN (FROM days WHERE day_no > 0) USING (business_id) GROUP BY 1
"""

BUSINESS_FEATURE_TABLE = f"""
SELECT business_id, {", ".join(BUSINESS_FEATURES)}
FROM ({BUSINESS_PROFILE})
JOIN ({PRICE_RANGE}) USING (business_id)
JOIN ({ATTRIBUTE_FLAGS}) USING (business_id)
JOIN ({MEAL_FLAGS}) USING (business_id)
JOIN ({ACTIVITY_LOOKUP}) USING (business_id)
JOIN ({OPENING_IMPUTED}) USING (business_id)
JOIN ({CLOSING_IMPUTED}) USING (business_id)
JOIN ({DAYS_OPEN_IMPUTED}) USING (business_id)
JOIN ({CATEGORY_MULTI_HOT}) USING (business_id)
"""

USABLE_RATINGS = """
SELECT r.*, average_stars, b.stars AS business_stars
FROM train_ratings AS r JOIN user_profiles USING (user_id) JOIN businesses AS b USING (business_id)
WHERE r.stars IS NOT NULL
"""


def _rating_dispersion_sql(mean_col: str) -> str:
    return f"""
    count(*) AS rating_count, sum((stars - {mean_col}) ^ 2) AS sum_sq_dev,
    avg((stars - {mean_col}) ^ 2) AS mean_sq_dev, min(stars) AS min_stars, max(stars) AS max_stars
    """


USER_RATING_STATS = f"SELECT user_id, {_rating_dispersion_sql('average_stars')} FROM ({USABLE_RATINGS}) GROUP BY 1"

BUSINESS_RATING_STATS = f"""
SELECT business_id, count(DISTINCT user_id) AS rater_count, avg(stars) AS mean_stars,
       {_rating_dispersion_sql("business_stars")}
FROM ({USABLE_RATINGS}) GROUP BY 1
"""

USER_STATS_LEAVE_ONE_OUT = f"""
SELECT line_no, user_id, count(*) OVER rest AS other_count, avg(stars) OVER rest AS mean_stars,
       min(stars) OVER rest AS min_stars, max(stars) OVER rest AS max_stars,
       avg((stars - average_stars) ^ 2) OVER rest AS mean_sq_dev
FROM ({USABLE_RATINGS})
WINDOW rest AS (PARTITION BY user_id ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""


def _profile_join_sql(pairs: str, kind: str) -> str:
    return f"""
    SELECT p.*, u.* EXCLUDE (user_id), business_stars, business_review_count, is_open,
           mean_sq_dev, min_stars, max_stars
    FROM {pairs} AS p
    {kind} JOIN ({USER_FEATURES}) AS u ON p.user_id = u.user_id
    {kind} JOIN ({BUSINESS_PROFILE}) AS b ON p.business_id = b.business_id
    LEFT JOIN ({USER_RATING_STATS}) AS s ON p.user_id = s.user_id
    """


TRAINING_JOIN = _profile_join_sql("train_ratings", "INNER")
SCORING_JOIN = _profile_join_sql("holdout_pairs", "LEFT")


def _matrix(pairs: str, kind: str) -> str:
    return f"""
    SELECT p.*, {", ".join(f"{name}::DOUBLE AS {name}" for name in MODEL_FEATURES)}
    FROM {pairs} AS p
    {kind} JOIN ({USER_FEATURES}) AS u ON p.user_id = u.user_id
    {kind} JOIN ({BUSINESS_FEATURE_TABLE}) AS b ON p.business_id = b.business_id
    """


TRAINING_MATRIX = _matrix("train_ratings", "INNER")
SCORING_MATRIX = _matrix("holdout_pairs", "LEFT")


def _unpivot_sql(matrix_sql: str) -> str:
    return f"""
    SELECT line_no, feature, value FROM ({matrix_sql})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (stars, {", ".join(MODEL_FEATURES)}))
    """


FEATURE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS matrix, feature, count(line_no) AS row_count,
           count(line_no) - count(value) AS null_count, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS stddev_value
    FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature)
    LEFT JOIN ({_unpivot_sql(matrix_sql)}) USING (feature) GROUP BY feature
    """
    for name, matrix_sql in {
        "training": TRAINING_MATRIX,
        "scoring": SCORING_MATRIX,
    }.items()
)

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (FROM ({_unpivot_sql(TRAINING_MATRIX)}) WHERE value IS NOT NULL),
names AS (SELECT unnest({["stars", *MODEL_FEATURES]}) AS name),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS row_count,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM cells AS a JOIN cells AS b ON a.line_no = b.line_no AND a.feature < b.feature
    GROUP BY 1, 2)
SELECT column_a, column_b, coalesce(row_count, 0) AS row_count, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b
      FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN measured USING (column_a, column_b)
"""

KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
           count(*) - count(t.{key}) AS null_rows,
           count(t.{key}) - count(p.{key}) AS unknown_rows,
           count(DISTINCT p.{key}) AS known_keys,
           count(DISTINCT t.{key}) - known_keys AS unknown_keys,
           (SELECT count(*) FROM {profiles}) - known_keys AS unused_profiles,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key}))
               AS max_rows_per_key
    FROM {table} AS t LEFT JOIN {profiles} AS p ON t.{key} = p.{key}
    """
    for key, profiles, tables in (
        ("user_id", "user_profiles", "train_ratings holdout_pairs"),
        (
            "business_id",
            "businesses",
            "train_ratings holdout_pairs checkins tips photos",
        ),
    )
    for table in tables.split()
)

FREQUENT_RATING_KEYS = """
SELECT key_column, key_value, count(*) AS approx_rows, any_value(total_rows) AS total_rows
FROM (SELECT user_id, business_id, count(*) OVER () AS total_rows FROM train_ratings)
UNPIVOT (key_value FOR key_column IN (user_id, business_id))
GROUP BY 1, 2 HAVING 200 * count(*) >= any_value(total_rows)
"""
