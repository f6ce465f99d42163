"""Maintenance of the readings table: backfill, deduplication, compaction and retention."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY, as_utc
from roomtide.plans.readings import last_versions
from roomtide.schemas import READING_KEY
from roomtide.session import cached, run_in_parallel
from roomtide.sources.catalog import Warehouse
from roomtide.sources.inputs import create_report_df
from roomtide.sources.table import DAY_COLUMN

log = logging.getLogger(__name__)

RETENTION_PERIOD = 90 * DAY
COMPACT_AFTER = 7 * DAY
# Compaction sorts by these columns so that each sensor's readings are stored contiguously.
SEGMENT_COLUMNS = ("room_id", "building_id", "sensor_type")


def backfill(warehouse: Warehouse, windows: DataFrame) -> None:
    """Upsert replayed windows into the readings, replacing all existing rows with the same key.

    Only the affected daily partitions are rewritten, atomically, and a rerun changes no readings.
    Windows without a building are quarantined. If the table has an ``origin`` column, it
    records whether the first backfill of a window ``replaced`` or ``inserted`` it.
    """
    table = warehouse.table("sensor_readings")
    table.create(windows.withColumn("created_at", F.current_timestamp()).schema)
    invalid_df = windows.filter(F.isnull("building_id")).withColumn(
        "reason", F.lit("no_building")
    )
    valid_df = windows.filter(F.isnotnull("building_id"))

    def upsert(existing_df: DataFrame) -> DataFrame:
        updates_df = (
            _with_origin(valid_df, existing_df)
            if "origin" in existing_df.columns
            else valid_df
        )
        updates_df = updates_df.withColumn("created_at", F.current_timestamp())
        return table.without(existing_df, valid_df).union(
            updates_df.to(existing_df.schema)
        )

    with cached(windows):
        log.info("replaying %d windows", windows.count())
        quarantine = partial(warehouse.quarantine, "sensor_readings", invalid_df)
        run_in_parallel(
            warehouse.spark,
            lambda: table.update(upsert, lambda _: valid_df),
            quarantine,
        )


def deduplicate_readings(
    warehouse: Warehouse, readings: DataFrame | None = None
) -> None:
    """Overwrite the table with each window's latest version, taken from ``readings`` if given."""
    table = warehouse.table("sensor_readings")
    if readings is None:
        table.update(last_versions)
    else:
        table.replace(last_versions(readings))


def compact(
    warehouse: Warehouse, now: datetime, min_age: timedelta = COMPACT_AFTER
) -> list[str]:
    """Compact the daily partitions that ended at least ``min_age`` ago and return their dates.

    Rows are sorted by sensor, then by descending timestamp.
    """
    table = warehouse.table("sensor_readings")
    days = table.days(before=as_utc(now - min_age).date())
    table.compact(days, [*SEGMENT_COLUMNS, F.desc("ts")])
    log.info("%d days of readings are compacted", len(days))
    return days


def apply_retention(
    warehouse: Warehouse, now: datetime, retention: timedelta = RETENTION_PERIOD
) -> list[str]:
    """Drop the daily partitions of readings and running totals that ended at least ``retention`` ago.

    Returns the dates dropped from the readings table.
    """
    for table in map(warehouse.table, ("window_totals", "sensor_readings")):
        days = table.days(before=as_utc(now - retention).date())
        table.drop_days(days)
    log.info("dropped %d days of readings", len(days))
    return days


def build_storage_report(warehouse: Warehouse) -> DataFrame:
    """Report the file count, compaction status and control totals of each daily partition."""
    table = warehouse.table("sensor_readings")
    daily_stats = (
        table.read()
        .groupBy(F.col(DAY_COLUMN).alias("reading_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*SEGMENT_COLUMNS)).alias("segment_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("avg_value").alias("value_sum"),
        )
    )
    uncompacted_days = {part.day for part in table.parts() if part.kind != "compacted"}
    layout = create_report_df(
        warehouse.spark,
        [
            (day, day not in uncompacted_days, file_count)
            for day, file_count in table.files_per_day().items()
        ],
        "reading_date string, compacted boolean, file_count bigint",
    ).withColumn("reading_date", F.col("reading_date").cast("date"))
    return daily_stats.join(layout, "reading_date").select(
        "reading_date", "compacted", *daily_stats.columns[1:], "file_count"
    )


def _with_origin(windows: DataFrame, existing_df: DataFrame) -> DataFrame:
    was_inserted = F.bool_or(F.col("origin").eqNullSafe("inserted")).alias(
        "was_inserted"
    )
    existing_keys = existing_df.groupBy(*READING_KEY).agg(was_inserted)
    origin = (
        F.when(~F.col("was_inserted"), "replaced").otherwise("inserted").alias("origin")
    )
    return windows.join(existing_keys, list(READING_KEY), "left").select(
        *windows.columns, origin
    )
