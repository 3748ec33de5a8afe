"""Helpers for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.arrays import bounded_slices, run_offsets
from starcast.storage import files
from starcast.storage.sizing import get_shuffle_parallelism
from starcast.storage.workspace import make_scratch_dir

Batches = Iterable[pa.RecordBatch]
# The columns of an output batch, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]

# Bytes of text per batch, sized so that the derived arrays fit in the CPU cache.
CACHE_BYTES = 256 * 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_NAME = "starcast"
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-tasks.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    Sets an Arrow batch byte limit suitable for text unless the session already has one, because
    the JVM and Python each hold several off-heap copies of a batch.
    """
    spark = df.sparkSession
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    with _DISTRIBUTION_LOCK:
        _distribute_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_non_empty_batches(batches)):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to small batches of ``df``, which must have a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, rebatch_by_text_size(batches)), schema
    )


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, keyed by a ``group`` column of type long.

    Each call receives as many small groups as fit in ``batch_rows``. The caller is responsible
    for bounding group size.
    """
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    grouped = df.repartition(num_partitions, "group").sortWithinPartitions("group")

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, batch_rows):
            yield from func(batch)

    return map_partitions(grouped, process_partition, schema)


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = CACHE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text`` each. A larger text gets its own batch."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def _iter_non_empty_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def _rebatch_by_group(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(combined["group"].to_numpy())
        group_slices = bounded_slices(np.diff(group_offsets), max_rows)
        chunks = [
            combined[group_offsets[groups.start] : group_offsets[groups.stop]]
            for groups in group_slices
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so it only needs to be installed on the driver."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, source)
    path = files.join_path(make_scratch_dir(spark), _ARCHIVE_NAME)
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
