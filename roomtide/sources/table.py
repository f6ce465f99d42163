"""Parquet tables with atomic commits.

Spark's overwrite modes delete before they write, so a failed job can leave a partial table. Here
a commit writes new Parquet directories and then publishes a versioned manifest of the live ones.
Readers see a consistent snapshot, and an interrupted job leaves the table unchanged. Only one job
can publish a given version, so concurrent writers never lose each other's updates.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roomtide.functions.clock import DAY, period_start, utc_date
from roomtide.operators.ordering import sort_balanced
from roomtide.sources.folder import Folder
from roomtide.sources.outbox import MicroBatch

DAY_COLUMN = "day"
COMMIT_COLUMN = "commit"
MAX_ROWS_PER_FILE = 10_000_000
MAX_COMMIT_ATTEMPTS = 5


class CommitConflictError(RuntimeError):
    """A concurrent job modified the data that this commit was based on."""


def starts_over(change: Callable) -> Callable:
    """Retry the decorated operation against the latest version on ``CommitConflictError``."""

    @wraps(change)
    def wrapper(*args, **kwargs):
        for _ in range(MAX_COMMIT_ATTEMPTS - 1):
            with suppress(CommitConflictError):
                return change(*args, **kwargs)
        return change(*args, **kwargs)

    return wrapper


class TablePart(NamedTuple):
    """One Parquet directory of a table. ``kind`` is ``rows``, ``compacted`` or ``upserts``."""

    folder: str
    day: str | None
    kind: str


class Manifest(NamedTuple):
    """Metadata for one table version, including the last micro-batch committed by each stream."""

    version: int = 0
    schema: StructType | None = None
    parts: Sequence[TablePart] = ()
    batches: Mapping[str, int] = {}

    def to_json(self) -> str:
        return json.dumps(self._replace(schema=self.schema.jsonValue())._asdict())

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        data = json.loads(text)
        schema = StructType.fromJson(data["schema"])
        parts = [TablePart(*p) for p in data["parts"]]
        return cls(data["version"], schema, parts, data["batches"])


class Table:
    """A versioned Parquet table.

    With ``split_by``, rows are partitioned on that timestamp column by a ``period`` of whole UTC
    days; each partition's start date is read back as ``day``. Added rows are conformed to the
    table schema: missing columns become null and extra columns are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        period: timedelta = DAY,
    ) -> None:
        self.spark = spark
        self.split_by = split_by
        self.period = period
        self._folder = Folder(spark, path)
        self._known = Manifest()
        self._own: set[str] = set()

    def listing(self) -> Manifest:
        """Return the current manifest, which has version 0 if nothing has been committed."""
        manifest = self._known
        version = manifest.version
        if not version and (latest_path := self._folder.last_name("versions")):
            version = int(latest_path.removeprefix("versions/").removesuffix(".json"))
        while self._folder.exists(_manifest_path(version + 1)):
            version += 1
        if version != manifest.version:
            manifest = self._known = self._listing_at(version)
        return manifest

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.listing().version > 0

    def parts(self, days: Collection[str | None] | None = None) -> list[TablePart]:
        """Return the live parts, oldest first, optionally limited to the given partitions."""
        return [
            part for part in self.listing().parts if days is None or part.day in days
        ]

    def days(self, before: date | None = None) -> list[str]:
        """Return the partition dates as ISO strings, optionally only those before a date."""
        days = sorted({part.day for part in self.parts() if part.day})
        if before is None:
            return days
        # Years beyond 9999 are written with a plus sign, which sorts ahead of the digits.
        return [
            day for day in days if day < before.isoformat() and not day.startswith("+")
        ]

    def files_per_day(self) -> Counter[str]:
        """Count the data files in each partition."""
        partition_dirs = (
            path.split("/")[-2] for path in self._scan(self.parts()).inputFiles()
        )
        return Counter(name.removeprefix(f"{DAY_COLUMN}=") for name in partition_dirs)

    def days_of(self, rows: DataFrame) -> set[str | None]:
        """Return the partitions that ``rows`` belong to, so that a job can prune the rest.

        None represents rows with a null timestamp, and all rows of an unpartitioned table.
        """
        days_df = rows.select(self._day().alias(DAY_COLUMN)).distinct()
        return {
            day for (day,) in days_df.select(F.col(DAY_COLUMN).cast("string")).collect()
        }

    def read(self, days: Collection[str | None] | None = None) -> DataFrame:
        """Read a snapshot, optionally of the given partitions. Later commits don't affect it."""
        return self._rows_of(self.parts(days))

    def follow(self) -> DataFrame:
        """Return a stream with the ``version`` of every commit; see ``written_in``."""
        reader = self.spark.readStream.schema("version long")
        return reader.json(self._folder.path("versions"))

    def written_in(self, first_version: int, last_version: int) -> DataFrame:
        """Return the rows added or rewritten in the given inclusive range of versions."""
        previous_parts = set(self._listing_at(first_version - 1).parts)
        new_parts = [
            part
            for part in self._listing_at(last_version).parts
            if part not in previous_parts
        ]
        return self._scan(new_parts).drop(COMMIT_COLUMN)

    def create(self, schema: StructType) -> None:
        """Create the table or add any missing columns, which are null for existing rows."""
        current_schema = self.listing().schema
        if current_schema is None or set(schema.names) - set(current_schema.names):
            self._commit(columns=schema)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return them as stored."""
        new_parts = self._write(rows)
        self._commit(added=new_parts)
        return self._rows_of(new_parts)

    @starts_over
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        old_parts = self.parts()
        schema = self._schema_of(rows)
        self._commit(old_parts, self._write(rows, schema), schema=schema)

    @starts_over
    def update(
        self,
        change: Callable[[DataFrame], DataFrame],
        get_affected_rows: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace the rows with the result of ``change``. Concurrently added rows are kept.

        ``get_affected_rows`` takes the stored rows and returns those to be changed or inserted.
        Only their partitions are then read and rewritten; if there are none, this is a no-op.
        """
        days = (
            self.days_of(get_affected_rows(self.read())) if get_affected_rows else None
        )
        if days is None or days:
            old_parts = self.parts(days)
            updated_df = change(self._rows_of(old_parts))
            schema = _merge_schemas(self.listing().schema, self._schema_of(updated_df))
            self._commit(old_parts, self._write(updated_df, schema), columns=schema)

    @starts_over
    def compact(self, days: Collection[str], order_by: Sequence[Column | str]) -> None:
        """Rewrite these partitions sorted and zstd-compressed, skipping any already compacted."""
        if uncompacted_days := {
            part.day for part in self.parts(days) if part.kind != "compacted"
        }:
            old_parts = self.parts(uncompacted_days)
            self._commit(
                old_parts,
                self._write(
                    self._rows_of(old_parts), kind="compacted", order_by=order_by
                ),
            )

    @starts_over
    def drop_days(self, days: Collection[str]) -> None:
        """Drop the given partitions without rewriting the others."""
        if old_parts := self.parts(days):
            self._commit(old_parts)

    def purge(self) -> None:
        """Delete the directories written by this instance that are no longer live.

        No other method deletes data. Call it only when no reader has an older version open.
        """
        for folder in self._own - {part.folder for part in self.parts()}:
            self._folder.remove(folder)
            self._own.remove(folder)

    def unused_paths(self) -> list[str]:
        """List the directories the table no longer references, for the storage owner to reclaim.

        Call it only while no job is writing: an in-progress write looks like an orphaned one.
        """
        live_dirs = {part.folder for part in self.parts()}
        all_parts = (
            part for name in self._folder.names("data") for part in self._parts_in(name)
        )
        return [
            self._folder.path(part.folder)
            for part in all_parts
            if part.folder not in live_dirs
        ]

    def _listing_at(self, version: int) -> Manifest:
        if not version:
            return Manifest()
        return Manifest.from_json(self._folder.read_text(_manifest_path(version)))

    def _day(self) -> Column:
        ts = F.col(self.split_by) if self.split_by else F.lit(None).cast("timestamp")
        return utc_date(period_start(ts, self.period))

    def _schema_of(self, rows: DataFrame) -> StructType:
        return (rows.drop(DAY_COLUMN) if self.split_by else rows).schema

    def _rows_of(self, parts: Sequence[TablePart]) -> DataFrame:
        return self._scan(parts).drop(COMMIT_COLUMN)

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        if not (self._known.version or self.exists()):
            raise FileNotFoundError(f"there is no table at {self._folder.root}")
        schema = self._known.schema.toNullable().add(COMMIT_COLUMN, "string")
        if self.split_by:
            schema.add(DAY_COLUMN, "date")
        if not parts:
            return self.spark.range(0).select().to(schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder.path("data")
        )
        return reader.parquet(*[self._folder.path(part.folder) for part in parts])

    def _write(
        self,
        rows: DataFrame,
        schema: StructType | None = None,
        kind: str = "rows",
        order_by: Sequence[Column | str] = (),
    ) -> list[TablePart]:
        """Write the rows to a new directory, which readers ignore until a manifest lists it."""
        if schema is None and not self.exists():
            self.create(self._schema_of(rows))
        manifest = self.listing()
        rows = rows.to((schema or manifest.schema).toNullable())
        partition_cols = [DAY_COLUMN] if self.split_by else []
        if partition_cols:
            rows = rows.withColumn(DAY_COLUMN, self._day())
        if order_by:
            rows = sort_balanced(rows, [*partition_cols, *order_by])
        elif partition_cols:
            # Rebalance so a small partition gets one file and a large one gets several.
            # Sorting lets time filters prune row groups.
            rows = rows.hint("rebalance", DAY_COLUMN).sortWithinPartitions(
                *partition_cols, self.split_by
            )
        commit_dir = (
            f"{COMMIT_COLUMN}={kind}-{manifest.version + 1:012d}-{uuid.uuid4().hex}"
        )
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
            self._folder.path(f"data/{commit_dir}"),
            partitionBy=partition_cols,
            compression="zstd" if order_by else None,
        )
        return self._parts_in(commit_dir)

    def _parts_in(self, commit_dir: str) -> list[TablePart]:
        folder = f"data/{commit_dir}"
        kind = commit_dir.removeprefix(f"{COMMIT_COLUMN}=").partition("-")[0]
        if not self.split_by:
            return [TablePart(folder, None, kind)]
        days = {entry: entry.partition("=")[2] for entry in self._folder.names(folder)}
        return [
            TablePart(
                f"{folder}/{entry}",
                None if day == "__HIVE_DEFAULT_PARTITION__" else day,
                kind,
            )
            for entry, day in days.items()
        ]

    def _commit(
        self,
        removed: Sequence[TablePart] = (),
        added: Sequence[TablePart] = (),
        schema: StructType | None = None,
        columns: Iterable[StructField] = (),
        batch: MicroBatch | None = None,
        seen: Sequence[TablePart] | None = None,
    ) -> None:
        """Commit the next version, retrying on top of any concurrent commit that takes its number.

        ``schema`` replaces the stored schema, while ``columns`` are merged into it. Raise
        ``CommitConflictError`` if a part to remove is no longer live, or if ``seen`` is given and
        the table has parts outside it.
        """
        removed_parts = set(removed)
        while True:
            base = self.listing()
            if not removed_parts.issubset(base.parts) or (
                seen is not None and set(base.parts) - set(seen)
            ):
                raise CommitConflictError(
                    f"another job keeps changing {self._folder.root}"
                )
            manifest = Manifest(
                base.version + 1,
                schema or _merge_schemas(base.schema, columns),
                [part for part in base.parts if part not in removed_parts]
                + list(added),
                {**base.batches, batch.stream: batch.number} if batch else base.batches,
            )
            with suppress(FileExistsError):
                self._folder.write_text(
                    _manifest_path(manifest.version), manifest.to_json()
                )
                break
        self._known = manifest
        self._own |= {part.folder for part in added}


def _manifest_path(version: int) -> str:
    return f"versions/{version:012d}.json"


def _merge_schemas(
    existing: StructType | None, new_fields: Iterable[StructField]
) -> StructType:
    existing = existing or StructType()
    return StructType(
        [
            *existing,
            *(field for field in new_fields if field.name not in existing.names),
        ]
    )
