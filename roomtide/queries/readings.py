"""Queries and maintenance jobs for the stored readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.anomaly import DEFAULT_THRESHOLDS, AnomalyThreshold
from roomtide.functions.clock import utc_date
from roomtide.operators.joins import union_all
from roomtide.plans import anomalies, readings, rollups
from roomtide.plans.readings import VALUE_COLUMNS, ANOMALY_COLUMNS
from roomtide.queries.common import AS_OF, available_now_schedule, create_run_warehouse
from roomtide.schemas import READING_KEY
from roomtide.sources.inputs import (
    read_table,
    read_tables,
    read_table_stream,
    read_tables_by_name,
)
from roomtide.sources.table import DAY_COLUMN
from roomtide.streaming.hourly import start_hourly_occupancy
from roomtide.streaming.runner import await_queries
from roomtide.streaming.sensors import WindowingConfig
from roomtide.warehouse import readings as lifecycle
from roomtide.warehouse.sql import ROOM_OVERVIEW_SQL, MATERIALIZED_VIEWS, execute_sql
from roomtide.warehouse.views import refresh_view


def latest_reading_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each room and sensor type."""
    return readings.get_latest_by_sensor(_read_sensor_readings(spark, folder))


def last_five_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest readings for each room, across all sensor types."""
    return readings.get_latest_n_per_room(_read_sensor_readings(spark, folder), 5)


def current_room_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered room with its building, latest reading and CRITICAL or OK status."""
    tables = read_tables(spark, folder, "rooms", "buildings", "sensor_readings")
    return readings.current_status(*tables)


def room_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build each room's status card: the latest reading per sensor type and any anomaly."""
    return readings.build_status_cards(
        *read_tables(spark, folder, "rooms", "sensor_readings")
    )


def room_history(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return each room's occupancy readings from the last 24 hours in chronological order."""
    return readings.get_sensor_history(_read_sensor_readings(spark, folder), now)


def room_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve all logged requests for a room's readings within a time range."""
    tables = read_tables(spark, folder, "user_requests", "sensor_readings")
    return readings.resolve_range_requests(*tables)


def building_sensor_summary(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize the last hour of readings per building, room and sensor type."""
    return rollups.building_summary(
        *read_tables(spark, folder, "sensor_readings", "rooms"), now
    )


def hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all readings by hour, room and sensor type."""
    return rollups.hourly(_read_sensor_readings(spark, folder))


def sensor_coverage_gaps(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Find the hours in the last day with no readings from a room's declared sensors."""
    return rollups.find_coverage_gaps(
        *read_tables(spark, folder, "rooms", "sensor_readings"), now
    )


def sensor_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of the readings per building and sensor type."""
    return rollups.estimate_sensor_quantiles(_read_sensor_readings(spark, folder))


def recent_anomalies(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return anomalous readings from the last hour, newest first."""
    return anomalies.get_recent_anomalies(_read_sensor_readings(spark, folder), now)


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive anomalous windows so that each incident is reported once."""
    return anomalies.group_into_incidents(_read_sensor_readings(spark, folder))


def anomaly_rule_backtest(
    spark: SparkSession,
    folder: str,
    limits: Sequence[AnomalyThreshold] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest the current thresholds and a capacity-based variant against recorded anomalies."""
    return anomalies.backtest_thresholds(
        *read_tables(spark, folder, "sensor_readings", "rooms"), limits
    )


def latest_occupancy_refresh(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Refresh the materialized view of each room's current occupancy."""
    return refresh_view(
        create_run_warehouse(spark),
        "latest_occupancy",
        _read_sensor_readings(spark, folder),
        now,
    )


def hourly_anomalies_refresh(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Refresh the materialized view of the last day's anomalies per hour, room and sensor type."""
    return refresh_view(
        create_run_warehouse(spark),
        "hourly_anomalies",
        _read_sensor_readings(spark, folder),
        now,
    )


def daily_room_energy(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Refresh the materialized view of daily energy use per room."""
    return refresh_view(
        create_run_warehouse(spark),
        "daily_room_energy",
        _read_sensor_readings(spark, folder),
        now,
    )


def room_hourly_occupancy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly occupancy and utilization per room from a stream of readings."""
    warehouse = create_run_warehouse(spark)
    stream_df = read_table_stream(spark, folder, "sensor_readings")
    load_rooms = partial(read_table, spark, folder, "rooms")
    await_queries(
        start_hourly_occupancy(
            stream_df, load_rooms, warehouse, available_now_schedule(warehouse)
        )
    )
    hourly_df = warehouse.table("room_hourly_occupancy").read()
    return hourly_df.select(*rollups.OCCUPANCY_COLUMNS, "utilization")


def warehouse_sql_access(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return an overview of each room by querying the warehouse's five views with SQL."""
    table_names = ["rooms", "buildings", "sensor_readings", "alerts"]
    warehouse = create_run_warehouse(
        spark, **read_tables_by_name(spark, folder, table_names)
    )
    readings_df = warehouse.table("sensor_readings").read()
    for view in MATERIALIZED_VIEWS.values():
        refresh_view(warehouse, view, readings_df, now)
    return execute_sql(warehouse, ROOM_OVERVIEW_SQL, now)


def readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings to each window's latest version and store them partitioned by day."""
    warehouse = create_run_warehouse(spark)
    lifecycle.deduplicate_readings(warehouse, _read_sensor_readings(spark, folder))
    deduped_df = warehouse.table("sensor_readings").read()
    return deduped_df.select(
        *READING_KEY,
        *VALUE_COLUMNS,
        "sample_count",
        *ANOMALY_COLUMNS,
        "created_at",
        "versions",
    )


def readings_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill readings from the message log and return the merged rows with their ``origin``."""
    existing_df = _read_sensor_readings(spark, folder).withColumns(
        {
            "sample_count": F.col("sample_count").cast("bigint"),
            "origin": F.lit("stored"),
        }
    )
    warehouse = create_run_warehouse(spark, sensor_readings=existing_df)
    replayed_df = WindowingConfig().readings(
        *read_tables(spark, folder, "broker_messages", "rooms")
    )
    lifecycle.backfill(warehouse, replayed_df)
    merged_df = warehouse.table("sensor_readings").read()
    return merged_df.select(
        *READING_KEY, *VALUE_COLUMNS, "sample_count", *ANOMALY_COLUMNS, "origin"
    )


def readings_retention(
    spark: SparkSession,
    folder: str,
    now: datetime = AS_OF,
    keep: timedelta = lifecycle.RETENTION_PERIOD,
) -> DataFrame:
    """Drop partitions past the retention period and return daily row counts before and after."""
    readings_df = _read_sensor_readings(spark, folder)
    warehouse = create_run_warehouse(spark, sensor_readings=readings_df)
    lifecycle.apply_retention(warehouse, now, keep)
    table = warehouse.table("sensor_readings")
    table.purge()
    before_df = readings_df.select(
        utc_date("ts").alias(DAY_COLUMN), F.lit(1).alias("before")
    )
    after_df = table.read().select(DAY_COLUMN, F.lit(1).alias("after"))
    return (
        union_all([before_df, after_df])
        .groupBy(F.col(DAY_COLUMN).alias("reading_date"))
        .agg(
            F.count("before").alias("rows_before"), F.count("after").alias("rows_after")
        )
        .withColumn("dropped", F.col("rows_after") == 0)
    )


def readings_compaction(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Compact daily partitions older than a week and report every partition's data and files."""
    warehouse = create_run_warehouse(
        spark, sensor_readings=_read_sensor_readings(spark, folder)
    )
    lifecycle.compact(warehouse, now)
    warehouse.table("sensor_readings").purge()
    return lifecycle.build_storage_report(warehouse)


def _read_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")
