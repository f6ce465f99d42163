"""Append-only event logs with one subdirectory per micro-batch."""

from __future__ import annotations

import json
import uuid
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtide.sources.folder import Folder

_SCHEMA_FILE = "_schema.json"


class MicroBatch(NamedTuple):
    """Identifies one micro-batch of a streaming query. Its name is stable across retries."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"stream={self.stream}/batch={self.number}"


class Outbox:
    """An event log for downstream consumers. Each batch is published atomically, exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def create(self, schema: StructType) -> None:
        """Store the event schema so that consumers can start before the first event."""
        if not self._folder.exists(_SCHEMA_FILE):
            with suppress(FileExistsError):
                self._folder.write_text(_SCHEMA_FILE, schema.json())

    def publish(
        self, events_df: DataFrame, batch: MicroBatch, in_order: bool = False
    ) -> bool:
        """Publish a micro-batch's events. Return False if they were published before a restart.

        With ``in_order``, streaming consumers receive the partitions of ``events_df`` in order.
        """
        self.create(events_df.schema)
        if self._folder.exists(batch.name):
            return False
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        events_df.write.parquet(self._folder.path(staging_dir))
        if in_order:
            self._folder.stamp_in_order(staging_dir)
        self._folder.publish(staging_dir, batch.name)
        return True

    def read(self) -> DataFrame:
        """Read all published events, including the ``stream`` and ``batch`` partition columns."""
        return self.spark.read.schema(self._schema()).parquet(self._folder.root)

    def events(self) -> DataFrame:
        """Read all published events without the partition columns."""
        return self.read().drop("stream", "batch")

    def follow(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the events as a stream, for a consumer or for forwarding to a broker."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = self.spark.readStream.schema(self._schema()).options(**options)
        return reader.parquet(self._folder.root)

    def _schema(self) -> StructType:
        event_schema = StructType.fromJson(
            json.loads(self._folder.read_text(_SCHEMA_FILE))
        )
        return event_schema.add("stream", "string").add("batch", "long")
