"""Batch jobs that read a directory of Parquet tables, write a result and return it from storage.

``output`` is the destination path and defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.evaluation.yardsticks import predict_profile_blend
from starcast.features import business
from starcast.features.activity import slot_count
from starcast.features.columns import MODEL_FEATURES
from starcast.features.matrix import FeatureTables
from starcast.functions.values import entry_count
from starcast.models.inputs import ModelInputs
from starcast.models.model_store import load_model
from starcast.models.settings import PRODUCTION_SETTINGS, BoostingSettings
from starcast.plans import ingest
from starcast.sources.dataset import Dataset
from starcast.storage import files
from starcast.storage.workspace import materialize, new_output_path, overwrite_table


def business_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write features for all businesses from their profiles and activity."""
    features = business.business_features(Dataset(spark, data_dir))
    return overwrite_table(
        features, output or new_output_path(spark, "business_features")
    )


def ratings_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse delivered training and holdout CSVs by their headers and quarantine invalid lines."""
    lines = Dataset(spark, data_dir).delivery_lines
    return ingest.ingest_ratings(
        lines, output or new_output_path(spark, "ratings")
    ).outcomes()


def delivery_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report valid, invalid and duplicate line counts for each delivered file."""
    report = ingest.validate_deliveries(Dataset(spark, data_dir).delivery_lines)
    return overwrite_table(report, output or new_output_path(spark, "delivery_report"))


def _build_business_overview(businesses: DataFrame) -> DataFrame:
    """Flatten businesses to their feature inputs, replacing map columns with entry counts."""
    count_columns = {"attributes": "attribute_count", "hours": "hours_count"}
    with_counts = businesses.withColumns(
        {name: entry_count(col(name)) for name in count_columns}
    )
    return with_counts.withColumnsRenamed(count_columns).drop("business_name", "city")
