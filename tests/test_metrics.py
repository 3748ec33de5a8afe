"""Test accuracy metrics on boundary, null and non-finite values."""

import math

import pytest

from starcast.evaluation import metrics
from starcast.operators.tables import create_local_df
from tests.support import collect_by_key


def make_scored_df(spark, *rows):
    return create_local_df(spark, rows, "prediction double, stars double")


def test_error_on_boundary_falls_in_upper_bucket(spark):
    scored_df = make_scored_df(
        spark, (4.5, 5.0), (3.0, 3.0), (3.0, 4.0), (3.5, 1.0), (5.25, 1.0)
    )
    report = collect_by_key(metrics.accuracy_report(scored_df), "bucket")
    assert [report[bucket][0] for bucket in range(5)] == [2, 1, 1, 0, 1]
    assert report[3] == (0, 5, 0.0, pytest.approx(2.261084))


def test_error_distribution_excludes_null_nan_and_infinite_errors(spark):
    scored_df = make_scored_df(
        spark, (1.0, None), (math.nan, 2.0), (math.inf, 2.0), (2.5, 2.0)
    )
    buckets = collect_by_key(metrics.error_distribution(scored_df), "bucket")
    assert buckets == {0: (1, 1.0), **dict.fromkeys(range(1, 5), (0, 0.0))}


def test_rmse_skips_null_and_nan_errors(spark):
    scored_df = make_scored_df(spark, (1.0, None), (1.0, math.nan), (5.0, 2.0))
    assert metrics.rmse(scored_df).first() == (3, 1, 3.0)
