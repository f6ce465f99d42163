"""Create and resolve stored alerts in bulk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.functions.values import stable_uuid
from roomtide.operators.joins import null_safe_join
from roomtide.plans.windows import (
    build_alert_columns,
    filter_anomaly_type_changes,
    build_window_alerts,
)
from roomtide.session import cached, checkpoint
from roomtide.sources.catalog import Warehouse

_INCIDENT_COLUMNS = ("room_id", "sensor_type", "anomaly_type", "ts")


def backfill_alerts(
    warehouse: Warehouse, readings: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Insert an alert for each flagged reading that has none, and return the new alerts.

    Existing alerts are matched on room, anomaly type and time, regardless of their source.
    Readings from unregistered rooms are quarantined.
    """
    table = warehouse.table("alerts")
    candidates = (
        readings.filter("anomaly_flag")
        .select(*_INCIDENT_COLUMNS)
        .distinct()
        .join(
            rooms.select("room_id", F.lit(True).alias("registered")), "room_id", "left"
        )
    )
    rejected = _to_unknown_room_rejections(
        candidates.filter(F.col("registered").isNull())
    )
    candidate_alerts = candidates.filter("registered").withColumns(
        build_alert_columns()
    )
    join_keys = ["room_id", "anomaly_type", "triggered_at"]
    existing_keys = table.read().select(join_keys).distinct()
    missing_alerts = null_safe_join(
        candidate_alerts, existing_keys, join_keys, "left_anti"
    ).select(
        stable_uuid("backfill", *_INCIDENT_COLUMNS).alias("alert_id"),
        "room_id",
        "sensor_type",
        "anomaly_type",
        "triggered_at",
        "severity",
        "message",
        F.lit(False).alias("resolved"),
    )
    with cached(candidates):
        warehouse.quarantine("alerts", rejected)
        new_alerts = checkpoint(missing_alerts)
    table.append(new_alerts.withColumn("created_at", F.current_timestamp()))
    return new_alerts


def sync_live_alerts(
    warehouse: Warehouse, changed_windows: DataFrame, rooms: DataFrame
) -> None:
    """Sync the stored alerts with the windows whose anomaly type the sensor job has changed.

    An alert is stored under the ID of its published event and deleted if its window is back
    within thresholds. Alerts resolved by an admin are retained, so a replay cannot reopen them.
    Alerts for unregistered rooms are quarantined.
    """
    table = warehouse.table("alerts")
    registered_rooms = rooms.select("room_id", F.lit(True).alias("registered"))
    changes = build_window_alerts(filter_anomaly_type_changes(changed_windows)).join(
        registered_rooms, "room_id", "left"
    )
    active_alerts = changes.filter("anomaly_type IS NOT NULL")
    latest_type = F.col("latest.anomaly_type")

    def with_latest_type(alerts: DataFrame) -> DataFrame:
        latest_by_alert = changes.select(
            "alert_id", F.struct("anomaly_type").alias("latest")
        )
        type_changed = F.isnotnull("latest") & ~latest_type.eqNullSafe(
            F.col("anomaly_type")
        )
        return alerts.join(latest_by_alert, "alert_id", "left").withColumn(
            "outdated", type_changed & _is_open()
        )

    def apply_type_changes(alerts: DataFrame) -> DataFrame:
        retained = with_latest_type(alerts).filter(
            ~F.col("outdated") | latest_type.isNotNull()
        )
        updated_type = F.when(F.col("outdated"), latest_type).otherwise(
            F.col("anomaly_type")
        )
        return retained.withColumn("anomaly_type", updated_type).select(alerts.columns)

    new_alerts = active_alerts.filter("registered").drop("registered")
    new_alerts = new_alerts.withColumns(
        {"resolved": F.lit(False), "created_at": F.current_timestamp()}
    )
    with cached(changes):
        if not (affected_days := table.days_of(changes)):
            return
        unregistered = active_alerts.filter("registered IS NULL").withColumnRenamed(
            "triggered_at", "ts"
        )
        if not unregistered.isEmpty():
            warehouse.quarantine("alerts", _to_unknown_room_rejections(unregistered))
        table.update(
            apply_type_changes,
            lambda _: with_latest_type(table.read(affected_days)).filter("outdated"),
        )
        table.insert_absent(new_alerts, affected_days)


def apply_resolutions(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Resolve each open alert with its earliest admin request, and return all alerts.

    The affected weekly partitions are rewritten atomically, and each resolved alert records its
    request in ``applied_request_id``. Other resolve requests are quarantined as
    ``alert_resolutions``.
    """
    table = warehouse.table("alerts")
    resolve_requests = requests.filter(F.col("request_type") == "resolve.alert").select(
        "request_id", "ts", "session_id", "user_role", "target_id", "note"
    )
    is_admin = F.col("user_role") == "admin"
    earliest_requests = resolve_requests.filter(is_admin).groupBy(
        F.lower("target_id").alias("alert_id")
    )
    earliest_requests = earliest_requests.agg(
        F.min(F.struct("ts", "request_id", "note")).alias("request")
    )
    table.create(StructType.fromDDL("applied_request_id bigint"))
    with cached(earliest_requests):
        table.update(
            lambda alerts: _apply_resolutions(alerts, earliest_requests),
            lambda alerts: alerts.filter(_is_open()).join(
                earliest_requests, "alert_id", "left_semi"
            ),
        )

    updated_alerts = table.read()
    applied_ids = updated_alerts.select(F.col("applied_request_id").alias("request_id"))
    reason = F.when(is_admin, "not_found_or_already_resolved").otherwise("not_admin")
    rejected = resolve_requests.join(applied_ids, "request_id", "left_anti").withColumn(
        "reason", reason
    )
    warehouse.quarantine("alert_resolutions", rejected)
    return updated_alerts


def _is_open() -> Column:
    return F.col("resolved").eqNullSafe(False)


def _to_unknown_room_rejections(unregistered: DataFrame) -> DataFrame:
    return unregistered.select(
        *_INCIDENT_COLUMNS, F.lit("unknown_room").alias("reason")
    )


def _apply_resolutions(alerts: DataFrame, earliest_requests: DataFrame) -> DataFrame:
    should_resolve = _is_open() & F.col("request").isNotNull()
    updates = {
        "resolved": F.lit(True),
        "resolved_at": F.col("request.ts"),
        "resolution_note": F.col("request.note"),
        "applied_request_id": F.col("request.request_id"),
    }
    return (
        alerts.join(earliest_requests, "alert_id", "left")
        .withColumns(
            {
                c: F.when(should_resolve, value).otherwise(F.col(c))
                for c, value in updates.items()
            }
        )
        .select(alerts.columns)
    )
