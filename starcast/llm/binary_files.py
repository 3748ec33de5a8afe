"""Raw file writes and byte-range reads within tasks, which Spark's data sources do not support."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def open_input_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified Spark path for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_output_file(path: str) -> pa.NativeFile:
    """Create a file at a fully qualified Spark path and open it for writing."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
