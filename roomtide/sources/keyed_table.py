"""Keyed tables supporting insert-if-absent, batch merges and streaming upserts.

Upserts are merge-on-read: each is one Parquet append, and reads return the latest rows per key.
``consolidate`` materializes that result and runs as a separate job.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY
from roomtide.operators.joins import null_safe_join
from roomtide.operators.latest import top_n_per_key
from roomtide.session import cached
from roomtide.sources.outbox import MicroBatch
from roomtide.sources.table import (
    COMMIT_COLUMN,
    DAY_COLUMN,
    TablePart,
    Table,
    starts_over,
)

# Beyond this many partitions, one range predicate per partition costs more than it saves.
_MAX_TIME_RANGES = 32

# Filters stored rows using only their key columns.
KeyFilter = Callable[[DataFrame], DataFrame]


class KeyedTable(Table):
    """A table whose rows are matched on the ``key`` columns using null-safe equality.

    In a partitioned table, all versions of a row must belong to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        split_by: str | None = None,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, path, split_by, period)
        self.key = list(key)

    @starts_over
    def insert_absent(
        self, df: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Insert one row for each key not yet in the table, and return the inserted rows.

        If given, ``days`` must cover every partition that could already contain these keys.
        """
        snapshot_parts = self.parts()
        new_df = top_n_per_key(df, self.key, df.columns).drop("seq")
        if candidate_parts := [
            part for part in snapshot_parts if days is None or part.day in days
        ]:
            new_df = self.without(new_df, self._scan(candidate_parts))
        new_parts = self._write(new_df)
        self._commit(added=new_parts, seen=snapshot_parts)
        return self._rows_of(new_parts)

    def merge(self, source_df: DataFrame) -> None:
        """Insert the source rows, replacing all stored rows with the same keys.

        Only the affected partitions are rewritten.
        """

        def get_affected_rows(target_df: DataFrame) -> DataFrame:
            if self.split_by in (None, *self.key):
                return source_df
            matched_df = null_safe_join(
                target_df, source_df.select(self.key), self.key, "left_semi"
            )
            return matched_df.select(self.split_by).union(
                source_df.select(self.split_by)
            )

        def apply_merge(target_df: DataFrame) -> DataFrame:
            return self.without(target_df, source_df).union(
                source_df.to(target_df.schema)
            )

        if not self.exists():
            self.create(self._schema_of(source_df))
        with cached(source_df):
            self.update(apply_merge, get_affected_rows)

    def has(self, batch: MicroBatch) -> bool:
        """Return whether a micro-batch was already committed, e.g. before a stream restart."""
        return self.listing().batches.get(batch.stream, -1) >= batch.number

    def upsert(
        self, df: DataFrame, batch: MicroBatch | None = None
    ) -> DataFrame | None:
        """Like ``merge``, but write only the incoming rows. Return them as stored.

        Replaying an already committed ``batch`` is a no-op and returns None.
        """
        if batch and self.has(batch):
            return None
        new_parts = self._write(df, kind="upserts")
        self._commit(added=new_parts, batch=batch)
        return self._rows_of(new_parts)

    @starts_over
    def consolidate(self, min_parts: int = 2) -> None:
        """Rewrite each partition with at least ``min_parts`` parts as a single part.

        Streams can keep writing concurrently.
        """
        part_counts = Counter(part.day for part in self.parts())
        if old_parts := self.parts(
            {day for day, count in part_counts.items() if count >= min_parts}
        ):
            self._commit(old_parts, self._write(self._rows_of(old_parts)))

    def read_around(
        self, df: DataFrame, key_filter: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read at least the stored rows within the time range ``df`` spans in each partition.

        Other partitions are pruned, and the time ranges are pushed down to the Parquet scan.
        ``key_filter`` is applied before row versions are ranked.
        """
        if not self.split_by:
            return self._rows_of(self.parts(), key_filter)
        ts = F.col(self.split_by)
        epoch_micros = F.unix_micros(self.split_by)
        grouped_by_day = df.groupBy(self._day().cast("string").alias(DAY_COLUMN))
        time_ranges = grouped_by_day.agg(F.min(epoch_micros), F.max(epoch_micros))
        time_ranges = time_ranges.filter(F.col(DAY_COLUMN).isin(self.days())).collect()
        stored_df = self._rows_of(
            self.parts({day for day, _, _ in time_ranges}), key_filter
        )
        if len(time_ranges) > _MAX_TIME_RANGES:
            return stored_df
        predicates = [
            ts.between(*[F.timestamp_micros(F.lit(bound)) for bound in bounds])
            for _, *bounds in time_ranges
        ]
        return stored_df.filter(
            reduce(lambda acc, predicate: acc | predicate, predicates, F.lit(False))
        )

    def without(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in ``other_df`` (a null-safe anti join)."""
        return null_safe_join(df, other_df.select(self.key), self.key, "left_anti")

    def _rows_of(
        self, parts: Sequence[TablePart], key_filter: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read parts, keeping the latest version of each key in partitions with pending upserts.

        All other partitions use a plain scan.
        """
        part_counts = Counter(part.day for part in parts)
        upsert_days = {
            part.day
            for part in parts
            if part.kind == "upserts" and part_counts[part.day] > 1
        }
        result_df = key_filter(
            self._scan([part for part in parts if part.day not in upsert_days])
        )
        if upsert_days:
            versions_df = key_filter(
                self._scan([part for part in parts if part.day in upsert_days])
            )
            latest_df = (
                versions_df.withColumn("_age", self._age())
                .filter("_age = 1")
                .drop("_age")
            )
            result_df = result_df.union(latest_df)
        return result_df.drop(COMMIT_COLUMN)

    def _age(self) -> Column:
        # A rewrite includes every upsert visible to it, so any remaining upserts are newer.
        upsert_commit = F.when(
            F.col(COMMIT_COLUMN).startswith("upserts"), F.col(COMMIT_COLUMN)
        )
        key_window = Window.partitionBy(
            *self.key, *([DAY_COLUMN] if self.split_by else [])
        )
        return F.rank().over(key_window.orderBy(upsert_commit.desc_nulls_last()))
