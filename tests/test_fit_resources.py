"""Multi-fit jobs reuse checkpointed training data and limit concurrent fits to available memory."""

import re
import threading

import pytest
from pyspark.sql.functions import col

from starcast.models import queries, training_set
from starcast.models.boosting import fit
from starcast.models.settings import BoostingSettings
from starcast.models.training_set import TrainingSet
from tests.support import capture_return_values

SINGLE_TREE_SETTINGS = BoostingSettings(rounds=1, max_depth=2)


@pytest.fixture
def training(spark):
    df = spark.range(60, numPartitions=2).selectExpr(
        "id AS line_no",
        "double(id % 2 + id % 3) AS stars",
        "id % 2 AS a",
        "nullif(id % 3, 0) AS b",
    )
    return TrainingSet.of(df, ["a", "b"])


def forbid_concurrent_fits(monkeypatch, module):
    """Simulate a cache too small for two fits, and fail if ``module`` still runs them concurrently."""
    fit_lock = threading.Lock()

    def fit_exclusively(*args):
        assert fit_lock.acquire(blocking=False)
        try:
            return fit(*args)
        finally:
            fit_lock.release()

    monkeypatch.setattr(training_set, "cache_bytes", lambda spark: 1)
    monkeypatch.setattr(module, "fit", fit_exclusively)


def test_excluding_fold_reuses_checkpoint(training, monkeypatch):
    expected = training.where(col("line_no") > 10).vectors().collect()
    checkpoints = capture_return_values(monkeypatch, training_set, "checkpoint")
    assert training.without_lines(0, 10).vectors().collect() == expected
    assert training.without_lines(11, 20).vectors().count() == 50
    assert len(checkpoints) == 1


def test_feature_vector_codegen_stays_within_jit_method_size_limit(spark, small):
    vectors_df = training_set.with_feature_vector(small.holdout, small.training.fills)
    query_execution = vectors_df.select(
        "stars", training_set.VECTOR
    )._jdf.queryExecution()
    generated_code = spark._jvm.PythonSQLUtils.explainString(query_execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000
