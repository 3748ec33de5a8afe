"""DuckDB reference queries for independently verifying the batch job outputs."""

from __future__ import annotations

from starcast.evaluation.duckdb_sql import PROFILE_BLEND
from starcast.features.duckdb_sql import (
    BUSINESS_FEATURE_TABLE,
    TRAINING_MATRIX,
    parse_decimal_sql,
)

BUSINESS_FEATURES = BUSINESS_FEATURE_TABLE

TRAINING_EXPORT = TRAINING_MATRIX

PREDICTIONS_SINK = f"""
SELECT row_number() OVER (ORDER BY line_no) AS row_pos, nullif(user_id, '') AS user_id,
       nullif(business_id, '') AS business_id, prediction
FROM ({PROFILE_BLEND})
"""

_FILLED_LINES = r"""
FROM delivery_lines WHERE NOT regexp_full_match(line_text, '[\s\v\x{85}\p{Z}]*')
"""
_MAP = "MAP(VARCHAR, VARCHAR)"
_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    _MAP: "'OBJECT'",
}


def _build_json_records_sql(file_name: str, key: str, fields: dict[str, str]) -> str:
    """Build a query returning each non-blank JSON line's status and, if valid, its typed fields."""

    def extract_field(name: str, sql_type: str) -> str:
        return f"try_cast(doc {'->' if sql_type == _MAP else '->>'} '{name}' AS {sql_type})"

    type_checks = "".join(f"""
        WHEN json_type(doc, '{name}') <> 'NULL' AND (
            json_type(doc, '{name}') NOT IN ({_JSON_TYPES[sql_type]}) OR {extract_field(name, sql_type)} IS NULL
        ) THEN 'bad_value'
        """ for name, sql_type in fields.items())
    schema = {key: "VARCHAR", **fields}
    select_list = ", ".join(
        f"if(status = 'ok', {extract_field(n, t)}, NULL) AS {n}"
        for n, t in schema.items()
    )
    return f"""
    SELECT line_no, delivery_id, file_name,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '{key}') IS DISTINCT FROM 'VARCHAR' OR (doc ->> '{key}') = ''
                THEN 'missing_key' {type_checks} ELSE 'ok' END AS status,
           {select_list}
    FROM (SELECT *, try_cast(line_text AS JSON) AS doc
          {_FILLED_LINES} AND file_name = '{file_name}')
    """


_USER_COUNTS = (
    "review_count, useful, funny, cool, fans, compliment_note, compliment_hot"
)
_USER_COLUMNS = f"user_id, average_stars, {_USER_COUNTS}"
_BUSINESS_VALUES = (
    "business_id, stars, review_count, latitude, longitude, is_open, categories"
)
_MAP_SIZES = """
cardinality(attributes)::BIGINT AS attribute_count, cardinality(hours)::BIGINT AS hours_count
"""

_USERS = _build_json_records_sql(
    "user.json",
    "user_id",
    {"average_stars": "DOUBLE", **dict.fromkeys(_USER_COUNTS.split(", "), "BIGINT")},
)
_BUSINESSES = _build_json_records_sql(
    "business.json",
    "business_id",
    {
        **dict.fromkeys(["stars", "latitude", "longitude"], "DOUBLE"),
        **dict.fromkeys(["review_count", "is_open"], "BIGINT"),
        **dict.fromkeys(["attributes", "hours"], _MAP),
        "categories": "VARCHAR",
    },
)
_CHECKINS = _build_json_records_sql("checkin.json", "business_id", {"time": _MAP})
_TIPS = _build_json_records_sql("tip.json", "business_id", {})
_PHOTOS = _build_json_records_sql("photo.json", "business_id", {})

USER_JSON_SCAN = f"SELECT line_no, status, {_USER_COLUMNS} FROM ({_USERS})"

BUSINESS_JSON_SCAN = f"""
SELECT line_no, status, {_BUSINESS_VALUES}, {_MAP_SIZES} FROM ({_BUSINESSES})
"""

ACTIVITY_JSON_SCAN = f"""
SELECT line_no, file_name, status, business_id,
       if(status = 'ok' AND file_name = 'checkin.json',
          coalesce(cardinality(time), 0), NULL)::BIGINT AS checkin_slots
FROM (({_CHECKINS}) UNION ALL BY NAME ({_TIPS}) UNION ALL BY NAME ({_PHOTOS}))
"""

_CSV_FIELDS = """
list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
"""
_WELL_QUOTED = (
    """regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)+')"""
)
_RATINGS = f"""
WITH lines AS (
    SELECT *, {_CSV_FIELDS} AS fields, first(line_text) OVER file AS header,
           first({_CSV_FIELDS}) OVER file AS names
    {_FILLED_LINES} AND file_name IN ('train.csv', 'holdout.csv')
    WINDOW file AS (PARTITION BY delivery_id, file_name ORDER BY line_no)),
picked AS (
    SELECT *, fields[list_position(names, 'user_id')] AS u,
           fields[list_position(names, 'business_id')] AS b,
           fields[list_position(names, 'stars')] AS s
    FROM lines WHERE line_text <> header)
SELECT line_no, delivery_id, file_name,
       CASE WHEN NOT list_has_all(names, ['user_id', 'business_id'])
                 OR file_name = 'train.csv' AND NOT list_contains(names, 'stars') THEN 'bad_header'
            WHEN len(fields) <> len(names) OR NOT {_WELL_QUOTED} THEN 'malformed'
            WHEN u = '' OR b = '' THEN 'missing_key'
            WHEN s <> '' AND {parse_decimal_sql("s")} IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status,
       if(status = 'ok', u, NULL) AS user_id, if(status = 'ok', b, NULL) AS business_id,
       if(status = 'ok', {parse_decimal_sql("s")}, NULL) AS stars
FROM picked
"""
RATINGS_SCAN = f"SELECT * EXCLUDE (delivery_id) FROM ({_RATINGS})"

_ALL_RECORDS = " UNION ALL BY NAME ".join(
    f"({query})" for query in (_USERS, _BUSINESSES, _CHECKINS, _TIPS, _PHOTOS, _RATINGS)
)
_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (status = '{status}') AS {status}_lines"
    for status in ("ok", "malformed", "missing_key", "bad_value", "bad_header")
)
DELIVERY_VALIDATION = f"""
SELECT delivery_id, file_name, count(*) AS total_lines,
       count(*) FILTER (status IS NULL) AS skipped_lines, {_STATUS_COUNTS},
       if(file_name IN ('tip.json', 'photo.json'), NULL,
          ok_lines - count(DISTINCT [user_id, business_id]) FILTER (status = 'ok'))
           AS repeated_keys,
       skipped_lines + ok_lines = total_lines
           AND (file_name NOT IN ('user.json', 'business.json') OR repeated_keys = 0) AS passed
FROM delivery_lines LEFT JOIN ({_ALL_RECORDS}) USING (line_no, delivery_id, file_name)
WHERE file_name IN ('user.json', 'business.json', 'checkin.json', 'tip.json', 'photo.json',
                    'train.csv', 'holdout.csv')
GROUP BY 1, 2
"""


def _build_upsert_sql(
    target_table: str, source_sql: str, key: str, columns: str
) -> str:
    return f"""
    WITH winners AS (
        FROM ({source_sql}) WHERE status = 'ok'
        QUALIFY line_no = max(line_no) OVER (PARTITION BY {key}))
    SELECT {columns}, if({key} IN (SELECT {key} FROM {target_table}), 'replaced', 'inserted') AS outcome,
           line_no AS source_line_no
    FROM winners
    UNION ALL
    SELECT {columns}, 'kept', NULL FROM {target_table} ANTI JOIN winners USING ({key})
    """


USER_UPSERT = _build_upsert_sql("user_profiles", _USERS, "user_id", _USER_COLUMNS)

_MERGED_BUSINESSES = _build_upsert_sql(
    "main.businesses",
    _BUSINESSES,
    "business_id",
    f"{_BUSINESS_VALUES}, attributes, hours",
)
BUSINESS_UPSERT = f"""
SELECT {_BUSINESS_VALUES}, {_MAP_SIZES}, outcome, source_line_no FROM ({_MERGED_BUSINESSES})
"""

# The CTEs shadow the stored tables, so the features are recomputed from the merged data.
BUSINESS_FEATURES_REFRESH = f"""
WITH businesses AS MATERIALIZED ({_MERGED_BUSINESSES}),
checkins AS (
    SELECT [0, line_no] AS line_no, business_id, time_slots::{_MAP} AS time_slots FROM main.checkins
    UNION ALL
    SELECT [1, line_no], business_id, time FROM ({_CHECKINS})),
tips AS (SELECT business_id FROM main.tips UNION ALL SELECT business_id FROM ({_TIPS})),
photos AS (SELECT business_id FROM main.photos UNION ALL SELECT business_id FROM ({_PHOTOS}))
{BUSINESS_FEATURE_TABLE}
"""
