"""Small-file I/O and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Join ``parts`` onto ``directory``, which may be a URI."""
    return "/".join([directory.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def check_safe_to_overwrite(spark: SparkSession, path: str, extension: str) -> None:
    """Raise if ``path`` contains anything other than previous Spark output in the same format.

    Spark's overwrite mode clears the target, so a mistyped path could otherwise cause data loss.
    """
    output_pattern = re.compile(
        rf"\.?(part-.+\.{extension}|_SUCCESS|_temporary)(\.crc)?"
    )
    for name in list_names(spark, path):
        if not output_pattern.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether ``path`` is a regular file whose content starts with ``prefix``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return False
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_bytes(spark, path, f"{json.dumps(content, indent=2)}\n".encode())


def write_json_atomic(
    spark: SparkSession, directory: str, name: str, content: Any
) -> None:
    """Create a JSON file atomically so readers never see a partial write."""
    staging_path = join_path(directory, f"_draft-{uuid.uuid4().hex}")
    write_json(spark, staging_path, content)
    commit_path(spark, staging_path, join_path(directory, name))


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to ``path``, which must not already exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not create {path}")


def replace_file(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically move a staged file to ``path``, replacing any existing file."""
    fs, target = _get_fs_and_path(spark, path)
    source = _get_fs_and_path(spark, staging_path)[1]
    if fs.getUri().getScheme() == "file":
        # Avoid leaving a checksum sidecar file, which any later edit would invalidate.
        fs = fs.getRawFileSystem()
    if not fs.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(source, target, overwrite)


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused staging path that can be renamed to ``path``, and clean it up on exit.

    The staging path is in a new sibling directory whose ``_`` prefix hides it from Spark readers.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    staging_dir = join_path(parent, f"_draft-{uuid.uuid4().hex}")
    hadoop_staging_dir = _get_fs_and_path(spark, staging_dir)[1]
    fs.mkdirs(hadoop_staging_dir)
    try:
        yield join_path(staging_dir, "draft")
    finally:
        fs.delete(hadoop_staging_dir, True)


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    temp_dir = join_path(parent, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
