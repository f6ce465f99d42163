"""Small-file operations under one directory, using the session's Hadoop file system."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, shared or local storage. All names are relative to it.

    Publishing relies on atomic renames, as Spark's own streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of ``name`` for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def create(self) -> None:
        """Create the root directory if it does not exist."""
        self._files.mkdirs(self._locate(""))

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries in ascending order; empty if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def last_name(self, name: str) -> str | None:
        """Return the last entry of a subdirectory in sort order, as ``<name>/<entry>``."""
        # Glob results are already sorted, so Python need not fetch every entry from the JVM.
        statuses = self._files.globStatus(self._locate(f"{name}/*"))
        return f"{name}/{statuses[-1].getPath().getName()}" if statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.publish(temp_name, name)
        finally:
            self.remove(temp_name)

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically publish temporary output as ``name``. Only one concurrent writer succeeds."""
        source = self._locate(temp_name)
        target = self._locate(name)
        self._files.mkdirs(target.getParent())
        if self._files.getScheme() == "file":
            _move_without_overwrite(
                *[self._files.pathToFile(path).getPath() for path in (source, target)]
            )
        elif self._files.exists(target) or not self._files.rename(source, target):
            error_type = FileExistsError if self._files.exists(target) else OSError
            raise error_type(f"could not publish {self.path(name)}")

    def stamp_in_order(self, name: str) -> None:
        """Set a subdirectory's modification times in name order, as streams read oldest first."""
        mtime_ms = 0
        for entry in sorted(self.names(name), key=lambda entry: (len(entry), entry)):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._files.setTimes(self._locate(f"{name}/{entry}"), mtime_ms, -1)

    def remove(self, name: str) -> None:
        """Delete a file or directory. Callers must pass only paths they wrote in this run."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def _move_without_overwrite(source: str, target: str) -> None:
    """Rename a directory or hard-link a file.

    On a mounted file system, a rename overwrites a file but not a non-empty directory.
    """
    if os.path.isdir(source):
        os.rename(source, target)
    else:
        os.link(source, target)
