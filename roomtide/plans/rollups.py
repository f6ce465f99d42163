"""Rollups of readings by hour, day, room and building."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    HOUR,
    floor_datetime,
    timestamp_literal,
    timestamp_sequence,
    period_start,
    utc_date,
)
from roomtide.operators.latest import max_per_key
from roomtide.operators.summaries import Measure, Summary
from roomtide.plans.readings import filter_measured_readings, filter_readings_since

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

OCCUPANCY_COLUMNS = (
    "room_id",
    "hour_start",
    "occupancy_avg",
    "occupancy_peak",
    "reading_count",
)


def hourly(readings: DataFrame) -> DataFrame:
    """Aggregate by room, sensor type and hour, weighting all stored readings equally."""
    hour = period_start("ts", HOUR).alias("hour_start")
    return readings.groupBy("room_id", hour, "sensor_type").agg(
        F.avg("avg_value").alias("value_avg"),
        F.min("min_value").alias("value_min"),
        F.max("max_value").alias("value_max"),
        F.count("*").alias("sample_count"),
        F.max(F.when(F.col("anomaly_flag"), 1).otherwise(0)).alias(
            "anomalies_detected"
        ),
    )


def summarize_hourly_occupancy(readings: DataFrame) -> Summary:
    """Define the aggregation used by ``compute_hourly_occupancy``, for batch or streaming input."""
    hour = period_start("ts", HOUR).alias("hour_start")
    return Summary(
        filter_measured_readings(readings, "occupancy").select(
            "room_id", hour, "avg_value"
        ),
        ["room_id", "hour_start"],
        {
            "occupancy_sum": Measure(F.sum("avg_value"), F.sum),
            "occupancy_peak": Measure(F.max("avg_value"), F.max),
            "reading_count": Measure(F.count("*"), F.sum),
        },
        {"occupancy_avg": F.col("occupancy_sum") / F.col("reading_count")},
    )


def compute_hourly_occupancy(readings: DataFrame) -> DataFrame:
    """Compute mean and peak occupancy per room and hour."""
    return summarize_hourly_occupancy(readings).whole().select(*OCCUPANCY_COLUMNS)


def with_utilization(occupancy: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``utilization`` (mean occupancy / capacity); null for unknown or zero-capacity rooms."""
    capacities = rooms.filter(F.col("capacity") > 0).select("room_id", "capacity")
    utilization = (F.col("occupancy_avg") / F.col("capacity")).alias("utilization")
    return occupancy.join(capacities, "room_id", "left").select(
        *occupancy.columns, utilization
    )


def compute_daily_energy(readings: DataFrame) -> DataFrame:
    """Compute energy use per room and day, deduplicating windows written more than once."""
    latest_windows = max_per_key(
        readings.filter(F.col("sensor_type") == "energy"),
        ["ts", "room_id", "building_id"],
        ["created_at", "avg_value"],
    )
    return latest_windows.groupBy("room_id", utc_date("ts").alias("reading_date")).agg(
        F.sum("avg_value").alias("energy_total"),
        F.max("avg_value").alias("energy_peak"),
        F.count("*").alias("window_count"),
    )


def building_summary(
    readings: DataFrame, rooms: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Aggregate recent window means per registered room and sensor type, adding ``building_id``."""
    summaries = (
        filter_readings_since(readings, now - lookback)
        .groupBy("room_id", "sensor_type")
        .agg(
            F.avg("avg_value").alias("avg_value"),
            F.min("avg_value").alias("min_value"),
            F.max("avg_value").alias("max_value"),
            F.max("ts").alias("last_updated"),
            F.bool_or("anomaly_flag").alias("has_anomaly"),
        )
    )
    enriched = summaries.join(rooms.select("room_id", "building_id"), "room_id")
    return enriched.select("building_id", *summaries.columns)


def find_coverage_gaps(
    rooms: DataFrame, readings: DataFrame, now: datetime, hours: int = 24
) -> DataFrame:
    """Return the recent complete clock hours in which a room's declared sensor has no readings."""
    end = floor_datetime(now, HOUR)
    start = end - hours * HOUR
    coverage = (
        filter_readings_since(readings, start)
        .filter(F.col("ts") < timestamp_literal(end))
        .groupBy("room_id", "sensor_type")
        .agg(F.collect_set(period_start("ts", HOUR)).alias("covered"))
    )
    declared_sensors = rooms.select(
        "room_id",
        "building_id",
        F.explode(F.array_distinct("sensors")).alias("sensor_type"),
    )
    missing_hours = F.array_except(
        timestamp_sequence(start, hours, HOUR), F.coalesce("covered", F.array())
    )
    return (
        declared_sensors.filter(F.col("sensor_type").isNotNull())
        .join(coverage, ["room_id", "sensor_type"], "left")
        .select(*declared_sensors.columns, F.explode(missing_hours).alias("hour_start"))
    )


def estimate_sensor_quantiles(
    readings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of ``avg_value`` per building and sensor type."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return (
        readings.filter(F.col("avg_value").isNotNull())
        .groupBy("building_id", "sensor_type")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("avg_value", list(quantiles.values()), accuracy).alias(
                "levels"
            ),
        )
        .withColumns(
            {name: F.col("levels")[index] for index, name in enumerate(quantiles)}
        )
        .drop("levels")
    )
