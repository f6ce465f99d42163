"""Maintain hourly aggregates from a stream of readings or from the stored readings table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import HOUR, MICROSECOND, period_start, shift_timestamp
from roomtide.plans.rollups import summarize_hourly_occupancy, with_utilization
from roomtide.session import cached
from roomtide.sources.catalog import Warehouse
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.runner import StreamSchedule, launch
from roomtide.streaming.totals import start_totals_sink


def start_hourly_occupancy(
    readings: DataFrame,
    read_rooms: Callable[[], DataFrame],
    warehouse: Warehouse,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Aggregate a stream of readings, including late ones, into ``room_hourly_occupancy``."""
    return start_totals_sink(
        "room_hourly_occupancy",
        summarize_hourly_occupancy(readings),
        warehouse,
        schedule,
        lambda hourly_totals: with_utilization(hourly_totals, read_rooms()),
    )


def start_readings_rollup(
    name: str,
    rollup: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Maintain the table ``name`` as a ``rollup`` of the stored readings by room and hour.

    A corrected reading replaces its previous values, which cannot be retracted from a minimum.
    Every room and hour that received a write is therefore recomputed from the current rows.
    """
    readings_table = warehouse.table("sensor_readings")
    rollup_table = warehouse.table(name)
    rollup_table.create(rollup(readings_table.read(days=())).schema)

    def write_batch(versions: DataFrame, batch: MicroBatch) -> None:
        min_version, max_version = versions.agg(
            F.min("version"), F.max("version")
        ).first()
        hour = period_start("ts", HOUR)
        affected = (
            readings_table.written_in(min_version, max_version)
            .select("room_id", hour.alias("hour"))
            .distinct()
        )
        with cached(affected):
            hour_bounds = F.explode(
                F.array("hour", shift_timestamp("hour", HOUR - MICROSECOND))
            ).alias("ts")
            candidates = readings_table.read_around(
                affected.select(hour_bounds)
            ).withColumn("hour", hour)
            rollup_table.upsert(
                rollup(candidates.join(affected, affected.columns, "left_semi")), batch
            )

    return launch(f"{name}_follower", readings_table.follow(), write_batch, schedule)
