"""Versioned storage for models, exports and reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from roomtide.sources.folder import Folder

_COMPLETE_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """The name and path of one version. Names sort by creation time."""

    name: str
    path: str


class Versions:
    """A directory with one subdirectory per version. Readers never see incomplete versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    @contextmanager
    def new(self) -> Iterator[Version]:
        """Yield a new version to write to, and mark it complete if the block succeeds."""
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"
        yield Version(name, self._folder.path(name))
        self._folder.write_text(f"{name}/{_COMPLETE_MARKER}", "")

    def all(self) -> list[Version]:
        """Return all complete versions, oldest first."""
        return [
            Version(name, self._folder.path(name))
            for name in self._folder.names()
            if self._folder.exists(f"{name}/{_COMPLETE_MARKER}")
        ]

    def newest(self) -> Version:
        """Return the latest complete version."""
        if versions := self.all():
            return versions[-1]
        raise FileNotFoundError(f"there is no complete version in {self._folder.root}")
