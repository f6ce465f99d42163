"""Queries over recorded anomalies: recent activity, incidents and threshold backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.anomaly import (
    DEFAULT_THRESHOLDS,
    AnomalyThreshold,
    anomaly_type,
)
from roomtide.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, period_start
from roomtide.operators.episodes import sessionize
from roomtide.operators.ordering import sort_balanced
from roomtide.operators.summaries import Measure
from roomtide.plans.readings import filter_readings_since


def get_recent_anomalies(
    readings: DataFrame, now: datetime, span: timedelta = HOUR
) -> DataFrame:
    """Return anomalous readings since ``now - span``, newest first."""
    anomalies_df = filter_readings_since(readings, now - span).filter("anomaly_flag")
    columns = [
        "ts",
        "room_id",
        "building_id",
        "sensor_type",
        "avg_value",
        "anomaly_type",
    ]
    return sort_balanced(anomalies_df.select(columns), [F.desc("ts")])


def hourly_counts(
    readings: DataFrame, now: datetime, span: timedelta = DAY
) -> DataFrame:
    """Count anomalous readings per hour, room and sensor type, strictly after ``now - span``.

    ``primary_anomaly_type`` is the alphabetically last type, not the most frequent one.
    """
    return (
        filter_readings_since(readings, now - span + MICROSECOND)
        .filter("anomaly_flag")
        .groupBy(period_start("ts", HOUR).alias("hour_start"), "room_id", "sensor_type")
        .agg(
            F.count("*").alias("anomaly_count"),
            F.max("anomaly_type").alias("primary_anomaly_type"),
        )
    )


def group_into_incidents(readings: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Sessionize anomalous windows per room, sensor type and anomaly type, one row per incident.

    Consecutive windows at most ``max_gap`` apart belong to the same incident.
    """
    measures = {
        "window_count": Measure(F.count_distinct("ts"), F.sum),
        "lowest_value": Measure(F.min("avg_value"), F.min),
        "highest_value": Measure(F.max("avg_value"), F.max),
    }
    key_cols = ["room_id", "sensor_type", "anomaly_type"]
    return sessionize(
        readings.filter("anomaly_flag"), key_cols, "ts", max_gap, measures
    )


def backtest_thresholds(
    readings: DataFrame,
    rooms: DataFrame,
    thresholds: Sequence[AnomalyThreshold] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count readings and rooms per sensor type and combination of three anomaly classifications.

    ``stored_type`` is the recorded type, ``fixed_type`` applies ``thresholds``, and
    ``capacity_type`` applies the same thresholds with each registered room's capacity as its
    occupancy threshold.
    """
    group_cols = ["sensor_type", "stored_type", "fixed_type"]
    capacity_sensor_types = [
        rule.sensor_type for rule in thresholds if rule.anomaly_type == "OVERCAPACITY"
    ]
    uses_capacity = F.col("sensor_type").isin(capacity_sensor_types)
    # Pre-aggregate before the rooms join; avg_value is only needed for capacity comparisons.
    counts_df = readings.groupBy(
        "room_id",
        "sensor_type",
        F.col("anomaly_type").alias("stored_type"),
        anomaly_type(thresholds).alias("fixed_type"),
        F.when(uses_capacity, F.col("avg_value")).alias("avg_value"),
    ).count()
    type_by_capacity = anomaly_type(thresholds, {"OVERCAPACITY": F.col("capacity")})
    capacity_type = F.when(uses_capacity, type_by_capacity).otherwise(
        F.col("fixed_type")
    )
    return (
        counts_df.join(rooms.select("room_id", "capacity"), "room_id", "left")
        .groupBy(*group_cols, capacity_type.alias("capacity_type"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("room_id").alias("room_count"),
        )
    )
