"""Queries over the alerts table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators.latest import DEFAULT_PAGE_SIZE
from roomtide.plans import alerts
from roomtide.queries.common import AS_OF, create_run_warehouse
from roomtide.sources.inputs import read_table, read_tables
from roomtide.warehouse.alerts import apply_resolutions, backfill_alerts


def active_alerts(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return all open alerts and how long they have been open, newest first."""
    return alerts.open_alerts(read_table(spark, folder, "alerts"), now)


def newest_alerts(
    spark: SparkSession, folder: str, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the latest alerts overall and per severity. A ``limit`` above 200 is rejected."""
    return alerts.get_latest_alerts_by_severity(
        read_table(spark, folder, "alerts"), limit=limit
    )


def alert_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return open alert counts and resolution times per building and severity."""
    return alerts.compute_resolution_times(
        *read_tables(spark, folder, "alerts", "rooms")
    )


def alert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing alerts for stored anomalous readings and return the inserted rows."""
    warehouse = create_run_warehouse(spark, alerts=read_table(spark, folder, "alerts"))
    return backfill_alerts(
        warehouse, *read_tables(spark, folder, "sensor_readings", "rooms")
    )


def alert_resolution_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge admin resolve requests into the alerts table and return the result."""
    warehouse = create_run_warehouse(spark, alerts=read_table(spark, folder, "alerts"))
    return apply_resolutions(
        warehouse, read_table(spark, folder, "user_requests")
    ).select(
        "alert_id",
        "room_id",
        "severity",
        "resolved",
        "resolved_at",
        "resolution_note",
        "applied_request_id",
    )
