"""Spark session setup for the command-line tools. Library functions use the caller's session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let Spark clean up checkpoints from completed fits; a hyperparameter search creates many.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(app_name: str) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
