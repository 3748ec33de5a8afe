"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starcast.cli.session import RECOMMENDED_SETTINGS
from starcast.models.boosting import fit
from starcast.models.inputs import ModelInputs
from starcast.models.settings import BoostingSettings
from starcast.sources.dataset import Dataset
from tests import edge_cases
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starcast-tests")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), **edge_cases.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def edge(spark, edge_dir):
    return Dataset(spark, edge_dir)


@pytest.fixture
def configure(spark):
    """Yield a Spark config setter and restore the original values after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def small(spark, small_dir):
    """Return the features and matrices for the smallest sample dataset."""
    return ModelInputs(spark, small_dir)


@pytest.fixture(scope="session")
def small_model(small):
    return fit(small.training, BoostingSettings(rounds=5))
