"""Edge-case tests for column expressions."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starcast.functions import hours, ratings, text
from starcast.operators.tables import create_local_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.plain_decimal, {"4": 4, "4.0": 4, "-.5": -0.5, "+4.": 4, "007": 7}),
        (
            text.plain_decimal,
            dict.fromkeys([" 4", "4\n", "1e3", "NaN", "4d", "٤", ".", "", None]),
        ),
        (
            text.strip_space,
            {"\t a  b\xa0\n": "a  b", "\u2003": "", "é": "é", None: None},
        ),
        (text.is_blank, {"": True, " \t\xa0": True, " x ": False}),
        (
            hours.clock_decimal,
            {"8:30": 8.3, "8:5": 8.5, " 08:00 ": 8, "9": 9, "26:0": 26},
        ),
        (hours.clock_decimal, dict.fromkeys(["9am", "1:2:3", "", None])),
        (hours.clock_hours, {"8:30": 8.5, " 08:6 ": 8.1, "0:0": 0, "24:00": 24}),
        (
            hours.clock_hours,
            dict.fromkeys(["9", "8:60", "24:1", "26:0", "008:00", None]),
        ),
        (
            text.csv_fields,
            {' a,"b,""c""",': [" a", 'b,"c"', ""], 'a"b,c': ['a"b', "c"]},
        ),
        (text.csv_fields, dict.fromkeys(['a,"b', '"a"b,c', '"'])),
    ],
)
def test_text_parsing(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == list(
        expected.values()
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=2, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_column_function(spark, text.csv_fields, buffer.getvalue().splitlines())
        == records
    )


def test_csv_fields_parses_long_lines_without_truncation(spark):
    records = [['x"' * 20_000, "y"], ["a,b"] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_column_function(spark, text.csv_fields, buffer.getvalue().splitlines())
        == records
    )


def test_most_frequent_keeps_ties_in_order_of_appearance(spark):
    arrays = [[22.0, 2.0, 2.0, 22.0, 9.0], [1.0, 3.0, 3.0], [], None]
    modes = evaluate_column_function(
        spark, hours.most_frequent, arrays, "array<double>"
    )
    assert modes == [[22.0, 2.0], [3.0], [], None]


def test_nudge_moves_towards_nearest_integer_rating(spark):
    values = [3.02, 3.3, 3.5, 3.98, 4.0, 5.2, -0.2, math.inf, math.nan, None]
    *adjusted, null_result = evaluate_column_function(
        spark, lambda v: ratings.nudge(v, 0.05), values, "double"
    )
    expected = [3, 3.25, 3.55, 4, 4, 5.15, -0.15, math.inf, math.nan]
    assert adjusted == pytest.approx(expected, nan_ok=True)
    assert null_result is None


@few_examples
@given(st.lists(st.floats(-9, 9), min_size=30), st.floats(0, 1))
def test_nudge_never_overshoots_integer_rating(spark, values, step):
    adjusted = evaluate_column_function(
        spark, lambda v: ratings.nudge(v, step), values, "double"
    )
    for before, after in zip(values, adjusted, strict=True):
        assert math.floor(before) <= after <= math.ceil(before)
