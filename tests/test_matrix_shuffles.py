"""Test that joining features to user-business pairs adds no unnecessary shuffles."""

import pytest

from starcast.features import queries as features
from starcast.features.matrix import FeatureTables
from starcast.models import queries as models
from tests.support import get_physical_plan, capture_return_values

LINE_NO_PARTITIONING = "hashpartitioning(line_no"
QUERIES = {
    "correlations": features.feature_correlations,
    "selection": models.forward_selection_linear,
    "ridge": models.linear_baseline,
}


@pytest.mark.parametrize("name", QUERIES)
def test_pairs_are_not_repartitioned_before_shuffle_joins(
    edge, no_broadcast, monkeypatch, name
):
    monkeypatch.setattr("starcast.storage.sizing._MIN_BYTES_PER_TASK", 1)
    joined_dfs = capture_return_values(monkeypatch, FeatureTables, "attach")
    QUERIES[name](edge.spark, edge.folder)
    assert joined_dfs and not any(
        LINE_NO_PARTITIONING in get_physical_plan(df) for df in joined_dfs
    )


def test_pairs_are_repartitioned_when_features_are_broadcast(spark, small):
    pairs_df = spark.range(100_000).withColumnRenamed("id", "line_no")
    assert LINE_NO_PARTITIONING in get_physical_plan(small.features.spread(pairs_df))
