"""Executor-side file I/O for formats that Spark has no writer for.

Paths are absolute paths or URIs on any filesystem Arrow supports, such as a shared mount or HDFS.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from roomtide.sources.folder import Folder


def create_output_dir(spark: SparkSession, path: str, *subdirs: str) -> str:
    """Create an output directory, raising ``FileExistsError`` if it is not empty."""
    output_dir = Folder(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    for name in ("", *subdirs):
        Folder(spark, output_dir.path(name)).create()
    return output_dir.root


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that failed tasks can be retried safely."""
    filesystem, fs_path = _resolve_filesystem(path)
    tmp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(tmp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(tmp_path)
        raise


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), os.path.normpath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)
