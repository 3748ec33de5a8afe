"""Scratch space and intermediate results in the cluster's shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starcast.storage import files

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which also receives MLlib's checkpoints.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="starcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return files.join_path(
        get_shared_dir(spark), "starcast", f"{prefix}-{uuid.uuid4().hex}"
    )


def make_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory on shared storage that is deleted on application exit."""
    return files.make_temp_dir(
        spark, files.join_path(get_shared_dir(spark), "starcast")
    )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing table, and read the result back."""
    files.check_safe_to_overwrite(rows.sparkSession, path, "parquet")
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary table that lasts until the application exits.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    the actual size of the result.
    """
    return overwrite_table(
        rows, files.join_path(make_scratch_dir(rows.sparkSession), "rows")
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like :func:`materialize`, but preserves partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
