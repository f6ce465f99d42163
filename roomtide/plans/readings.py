"""Dashboard queries over stored readings: latest values, status cards and histories.

Stored readings have no primary key and often share a ``ts``. When selecting a single row, the
latest write wins and the remaining columns break ties, so results never depend on row order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    DAY,
    MICROSECOND,
    as_utc,
    timestamp_literal,
    shift_timestamp,
)
from roomtide.operators.intervals import interval_join
from roomtide.operators.latest import top_n_per_key, max_per_key
from roomtide.operators.ordering import with_row_number
from roomtide.schemas import READING_KEY
from roomtide.sources.table import DAY_COLUMN

VALUE_COLUMNS = ("avg_value", "min_value", "max_value")
ANOMALY_COLUMNS = ("anomaly_flag", "anomaly_type")
RECENCY_COLUMNS = ("ts", "created_at")


def filter_readings_since(readings: DataFrame, start: datetime) -> DataFrame:
    """Return readings at or after ``start``, pruning older partitions if partitioned by day."""
    if DAY_COLUMN in readings.columns:
        readings = readings.filter(F.col(DAY_COLUMN) >= as_utc(start).date())
    return readings.filter(F.col("ts") >= timestamp_literal(start))


def readings_between(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return readings from ``start`` to ``end`` inclusive; see ``filter_readings_since``."""
    if DAY_COLUMN in readings.columns:
        readings = readings.filter(F.col(DAY_COLUMN) <= as_utc(end).date())
    return filter_readings_since(readings, start).filter(
        F.col("ts") <= timestamp_literal(end)
    )


def filter_measured_readings(readings: DataFrame, sensor_type: str) -> DataFrame:
    """Return readings of the given sensor type with a non-null ``avg_value``."""
    return readings.filter(
        (F.col("sensor_type") == sensor_type) & F.col("avg_value").isNotNull()
    )


def last_versions(readings: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each window and add a count of stored ``versions``."""
    columns = readings.drop(DAY_COLUMN, "versions").columns
    order_columns = ["created_at", "sample_count", *VALUE_COLUMNS, *ANOMALY_COLUMNS]
    order_columns += [
        name for name in columns if name not in (*READING_KEY, *order_columns)
    ]
    latest = max_per_key(
        readings, READING_KEY, order_columns, {"versions": F.count("*")}
    )
    return latest.select(*columns, "versions")


def get_latest_by_sensor(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each room and sensor type."""
    order_columns = [*RECENCY_COLUMNS, "building_id", "avg_value", *ANOMALY_COLUMNS]
    latest = max_per_key(readings, ["room_id", "sensor_type"], order_columns)
    return latest.select(
        "room_id", "sensor_type", "building_id", "ts", "avg_value", *ANOMALY_COLUMNS
    )


def latest_occupancy(readings: DataFrame) -> DataFrame:
    """Return the latest reported occupancy count for each room."""
    latest = get_latest_by_sensor(readings.filter(F.col("sensor_type") == "occupancy"))
    return latest.select(
        "room_id",
        "building_id",
        "ts",
        F.col("avg_value").alias("occupancy_count"),
        *ANOMALY_COLUMNS,
    )


def get_latest_n_per_room(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` readings for each room, across all sensor types."""
    order_by = [
        F.desc(name)
        for name in (*RECENCY_COLUMNS, "sensor_type", *VALUE_COLUMNS, "anomaly_flag")
    ]
    recent = top_n_per_key(readings, ["room_id"], order_by, n)
    return recent.select(
        "room_id", "seq", "sensor_type", "ts", *VALUE_COLUMNS, "anomaly_flag"
    )


def current_status(
    rooms: DataFrame, buildings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each registered room with its building and its latest reading of any sensor type."""
    latest = max_per_key(
        readings,
        ["room_id"],
        [*RECENCY_COLUMNS, "sensor_type", *VALUE_COLUMNS, *ANOMALY_COLUMNS],
    )
    building_names = buildings.select(
        "building_id", F.col("name").alias("building_name")
    )
    return (
        rooms.select("room_id", "name", "building_id", "floor", "capacity")
        .join(building_names, "building_id", "left")
        .join(latest, "room_id", "left")
        .select(
            "room_id",
            "name",
            "building_id",
            "floor",
            "capacity",
            "building_name",
            "sensor_type",
            *VALUE_COLUMNS,
            *ANOMALY_COLUMNS,
            F.col("ts").alias("last_reading_ts"),
            _status_column(F.col("anomaly_flag")),
        )
    )


def build_status_cards(rooms: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each registered room with its latest reading per sensor type and overall status."""
    latest = max_per_key(
        readings,
        ["room_id", "sensor_type"],
        [*RECENCY_COLUMNS, *VALUE_COLUMNS, *ANOMALY_COLUMNS],
    )
    anomaly = F.when(F.col("anomaly_flag"), F.struct("sensor_type", "anomaly_type"))
    cards = latest.groupBy("room_id").agg(
        F.sort_array(
            F.collect_list(F.struct("sensor_type", *VALUE_COLUMNS, "ts"))
        ).alias("sensors"),
        F.max(anomaly).alias("flagged"),
        F.max("ts").alias("last_updated"),
    )
    return (
        rooms.drop("sensors")
        .join(cards, "room_id", "left")
        .select(
            "room_id",
            F.col("name").alias("room_name"),
            "building_id",
            "capacity",
            F.coalesce("sensors", F.array()).alias("sensors"),
            F.col("flagged").isNotNull().alias("anomaly_flag"),
            "flagged.anomaly_type",
            "last_updated",
            _status_column(F.col("flagged").isNotNull()),
        )
    )


def get_sensor_history(
    readings: DataFrame,
    now: datetime,
    sensor_type: str = "occupancy",
    lookback: timedelta = DAY,
) -> DataFrame:
    """Return each room's recent readings of one sensor type, numbered chronologically."""
    columns = ["ts", "sensor_type", *VALUE_COLUMNS, "anomaly_flag"]
    recent = filter_readings_since(readings, now - lookback).filter(
        F.col("sensor_type") == sensor_type
    )
    numbered = with_row_number(recent.select("room_id", *columns), columns, ["room_id"])
    return numbered.select("room_id", "seq", *columns)


def resolve_range_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings in each ``get.range`` request's room and inclusive time range.

    Readings are numbered chronologically within each request.
    """
    ranges = (
        requests.filter(F.col("request_type") == "get.range")
        .filter(F.col("range_start") <= F.col("range_end"))
        .select(
            "request_id",
            F.col("target_id").alias("room_id"),
            F.col("sensor_type").alias("wanted_type"),
            F.col("range_start").alias("since"),
            shift_timestamp("range_end", MICROSECOND).alias("until"),
        )
        .distinct()
    )
    columns = ["ts", "sensor_type", *VALUE_COLUMNS]
    matches_type = F.col("wanted_type").isNull() | (
        F.col("wanted_type") == F.col("sensor_type")
    )
    matched = interval_join(ranges, readings, ["room_id"], "ts").filter(matches_type)
    numbered = with_row_number(
        matched.select("request_id", *columns), columns, ["request_id"]
    )
    return numbered.select("request_id", "seq", *columns)


def _status_column(is_anomalous: Column) -> Column:
    return F.when(is_anomalous, "CRITICAL").otherwise("OK").alias("status")
