"""Aggregate events into windowed readings, and build dashboard and admin events from them.

The streaming job and the batch backfill share these plans, so both produce the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.anomaly import (
    DEFAULT_THRESHOLDS,
    AnomalyThreshold,
    anomaly_type,
)
from roomtide.functions.clock import (
    END_OF_TIME_MICROS,
    SECOND,
    period_start,
    shift_timestamp,
    tumbling_window,
)
from roomtide.functions.payloads import to_payload
from roomtide.functions.values import stable_uuid
from roomtide.operators.summaries import Measure, Summary
from roomtide.schemas import READING_KEY, ROOM_UPDATE_PAYLOAD_SCHEMA

WINDOW_DURATION = 5 * SECOND

READING_COLUMNS = (
    *READING_KEY,
    "avg_value",
    "min_value",
    "max_value",
    "sample_count",
    "anomaly_flag",
    "anomaly_type",
    "window_start",
    "window_end",
)

_SENSOR_KEY = READING_KEY[1:]


def summarize_windows(
    events: DataFrame, window: timedelta = WINDOW_DURATION
) -> Summary:
    """Define the aggregates per room, building, sensor type and window; ``ts`` is the window end."""
    window_end = shift_timestamp(period_start("ts", window), window).alias("ts")
    return Summary(
        _filter_windowable_events(events).select(window_end, *_SENSOR_KEY, "raw_value"),
        READING_KEY,
        {
            "value_sum": Measure(F.sum("raw_value"), F.sum),
            "min_value": Measure(F.min("raw_value"), F.min),
            "max_value": Measure(F.max("raw_value"), F.max),
            "sample_count": Measure(F.count("*"), F.sum),
        },
        {"avg_value": F.col("value_sum") / F.col("sample_count")},
    )


def fill_missing_building(aggregates: DataFrame, rooms: DataFrame) -> DataFrame:
    """Fill null ``building_id`` values by looking up the room's building."""
    building_lookup = rooms.select("room_id", F.col("building_id").alias("_home"))
    joined = aggregates.join(building_lookup, "room_id", "left")
    return joined.withColumn("building_id", F.coalesce("building_id", "_home")).drop(
        "_home"
    )


def with_anomaly_columns(
    aggregates: DataFrame, window: timedelta, thresholds: Sequence[AnomalyThreshold]
) -> DataFrame:
    """Add the anomaly and window boundary columns required by ``READING_COLUMNS``."""
    return aggregates.withColumn("anomaly_type", anomaly_type(thresholds)).withColumns(
        {
            "anomaly_flag": F.col("anomaly_type").isNotNull(),
            "window_start": shift_timestamp("ts", -window),
            "window_end": F.col("ts"),
        }
    )


def compute_windowed_readings(
    events: DataFrame,
    window: timedelta = WINDOW_DURATION,
    thresholds: Sequence[AnomalyThreshold] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate an event log, or a stream whose watermark expires windows, into readings."""
    group_keys = [tumbling_window("ts", window), *_SENSOR_KEY]
    summary = summarize_windows(events, window)._replace(
        rows=_filter_windowable_events(events), key=group_keys
    )
    aggregates = summary.whole().withColumn("ts", F.col("window.end"))
    return with_anomaly_columns(aggregates, window, thresholds).select(*READING_COLUMNS)


def compute_window_versions(
    events: DataFrame,
    window: timedelta = WINDOW_DURATION,
    trigger_interval: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Simulate a stream's output at ``trigger_interval`` from an event log with ``received_at``.

    Returns one row per window and micro-batch that updated it, with its cumulative aggregates.
    """
    batch_aggregates = (
        _filter_windowable_events(events)
        .groupBy(
            shift_timestamp(
                period_start("received_at", trigger_interval), trigger_interval
            ).alias("published_at"),
            shift_timestamp(period_start("ts", window), window).alias("ts"),
            "room_id",
            "building_id",
            "sensor_type",
        )
        .agg(
            F.sum("raw_value").alias("total"),
            F.min("raw_value").alias("least"),
            F.max("raw_value").alias("greatest"),
            F.count("*").alias("count"),
        )
    )
    running_window = Window.partitionBy(*READING_KEY).orderBy("published_at")
    return batch_aggregates.select(
        "published_at",
        *READING_KEY,
        (
            F.sum("total").over(running_window) / F.sum("count").over(running_window)
        ).alias("avg_value"),
        F.min("least").over(running_window).alias("min_value"),
        F.max("greatest").over(running_window).alias("max_value"),
        F.sum("count").over(running_window).alias("sample_count"),
    )


def room_updates(readings: DataFrame) -> DataFrame:
    """Build one event per reading, with ``room_id``, ``created_at`` and a JSON ``payload``."""
    payload = to_payload(
        "room_id",
        "building_id",
        "sensor_type",
        "avg_value",
        "min_value",
        "max_value",
        F.coalesce("sample_count", F.lit(0)).alias("sample_count"),
        F.coalesce("anomaly_flag", F.lit(False)).alias("anomaly_flag"),
        "anomaly_type",
        "window_start",
        "window_end",
    )
    return readings.select("room_id", "created_at", payload.alias("payload"))


def parse_room_updates(updates: DataFrame, keep: str = "payload") -> DataFrame:
    """Parse published room updates into their payload fields, passing the ``keep`` column through."""
    parsed = updates.select(
        F.from_json("payload", ROOM_UPDATE_PAYLOAD_SCHEMA).alias("body"), keep
    )
    return parsed.select("body.*", keep)


def convert_updates_to_readings(updates: DataFrame) -> DataFrame:
    """Convert published room updates back into readings."""
    return parse_room_updates(updates, keep="created_at").withColumn(
        "ts", F.col("window_end")
    )


def build_alert_columns() -> dict[str, Column]:
    """Return the alert column expressions for an anomalous reading, keyed by column name."""
    return {
        "severity": F.lit("CRITICAL"),
        "message": F.format_string(
            "Anomaly detected for %s in %s", "sensor_type", "room_id"
        ),
        "triggered_at": F.col("ts"),
    }


def filter_anomaly_type_changes(changed: DataFrame) -> DataFrame:
    """Keep the windows whose ``anomaly_type`` differs from their ``earlier_type``."""
    return changed.filter(~F.col("anomaly_type").eqNullSafe(F.col("earlier_type")))


def build_window_alerts(readings: DataFrame) -> DataFrame:
    """Build a candidate alert for each window. Its id is stable across versions of the window."""
    return readings.select(
        stable_uuid("window", *READING_KEY).alias("alert_id"),
        *_SENSOR_KEY,
        "anomaly_type",
        *[column.alias(name) for name, column in build_alert_columns().items()],
    )


def get_active_alerts(readings: DataFrame) -> DataFrame:
    """Return one alert per anomalous window."""
    return build_window_alerts(readings.filter(F.col("anomaly_type").isNotNull()))


def alert_events(readings: DataFrame) -> DataFrame:
    """Build one JSON alert event per anomalous window."""
    return _to_alert_events(get_active_alerts(readings))


def withdrawal_events(changed: DataFrame) -> DataFrame:
    """Build one JSON event per window whose mean is back within thresholds after later events."""
    recovered = build_window_alerts(
        filter_anomaly_type_changes(changed).filter(F.col("anomaly_type").isNull())
    )
    message = F.format_string("Back within limits: %s in %s", "sensor_type", "room_id")
    return _to_alert_events(
        recovered.drop("anomaly_type", "severity").withColumn("message", message)
    )


def _to_alert_events(alerts: DataFrame) -> DataFrame:
    fields = [
        F.col(name).alias("timestamp" if name == "triggered_at" else name)
        for name in alerts.columns
    ]
    payload = to_payload(*fields).alias("payload")
    return alerts.select("alert_id", "room_id", "triggered_at", payload)


def _filter_windowable_events(events: DataFrame) -> DataFrame:
    """Drop events whose window bounds could overflow the supported timestamp range."""
    return events.filter(
        F.unix_micros("ts").between(-END_OF_TIME_MICROS, END_OF_TIME_MICROS)
    )
