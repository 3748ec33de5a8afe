"""Approximate statistics stay within their documented error bounds."""

import numpy as np
import pytest

from starcast.evaluation import queries as evaluation
from starcast.evaluation.duckdb_sql import PROFILE_BLEND
from starcast.features import queries as features
from starcast.features.duckdb_sql import EXACT_CATEGORY_REACH, TRAINING_MATRIX
from starcast.operators import distributions, moments
from starcast.operators.frequencies import find_frequent_values
from starcast.operators.tables import create_local_df
from tests.support import collect_by_key, run_sql


@pytest.fixture(params=["medium_dir", "edge_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(values, estimate, probability, relative_error):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def test_feature_deciles(spark, data_dir):
    matrix = run_sql(TRAINING_MATRIX, data_dir)
    deciles = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len({(row.feature, row.decile) for row in deciles}) == len(deciles) == 45 * 9
    for row in deciles:
        values = matrix[row.feature].drop_null().to_numpy()
        assert row.value_count == len(values)
        if len(values):
            assert_approx_quantile(values, row.cut_value, row.decile / 10, 0.005)
        else:
            assert row.cut_value is None


def test_deciles_with_skewed_weights(spark):
    values = np.arange(100_000.0)
    weights = np.where(values % 25_000 == 7, 30_000, 1)
    df = create_local_df(
        spark, zip(values, weights, strict=True), "x double, weight bigint"
    )
    for row in distributions.estimate_deciles(
        distributions.sum_weights_by_value(df, ["x"])
    ).collect():
        assert row.value_count == weights.sum()
        assert_approx_quantile(
            values.repeat(weights), row.cut_value, row.decile / 10, 0.001
        )


def test_error_quantiles(spark, data_dir):
    scored = run_sql(PROFILE_BLEND, data_dir).to_pandas()
    errors = {
        stars: group.error.abs().to_numpy() for stars, group in scored.groupby("stars")
    }
    quantiles = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (s, p) for s in errors for p in (50, 90, 99)
    ]
    for row in quantiles:
        assert row.pairs == len(errors[row.stars])
        assert_approx_quantile(
            errors[row.stars], row.abs_error, row.percentile_no / 100, 0.001
        )


def test_category_reach(spark, data_dir):
    estimated = collect_by_key(
        features.approx_category_reach(spark, data_dir), "category"
    )
    exact = run_sql(EXACT_CATEGORY_REACH, data_dir).to_pylist()
    assert len(estimated) == len(exact)
    for row in exact:
        rating_count, user_count = estimated[row["category"]]
        assert rating_count == row["rating_count"]
        assert user_count >= 1 and user_count == pytest.approx(
            row["users"], rel=0.05, abs=2
        )


def test_finds_frequent_value_in_high_cardinality_column(spark):
    df = spark.range(0, 50_000, numPartitions=13).selectExpr(
        "if(id % 200 = 0, -1, id) AS key"
    )
    assert find_frequent_values(df, ["key"], 0.005).collect() == [
        ("key", -1, 250, 50_000)
    ]


def test_correlations_handle_large_offsets_and_pairwise_zero_variance(spark):
    noise = np.random.default_rng(0).normal(size=(2, 500))
    a, b = 1e9 + noise[0], noise[0] + noise[1]
    # "step" varies overall but is constant where "half" is non-null.
    rows = [
        (a[n], b[n], 0.1 * (n < 250), b[n] if n < 250 else None) for n in range(500)
    ]
    df = create_local_df(
        spark, rows, "a double, b double, step double, half double"
    ).repartition(5)
    means = moments.compute_column_means(df, df.columns)
    correlations = {
        row[:2]: row[2:] for row in moments.compute_correlations(df, means).collect()
    }
    assert correlations["a", "b"] == (
        500,
        pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9),
    )
    assert correlations["b", "half"] == (250, pytest.approx(1))
    assert correlations["half", "step"] == (250, None)
