"""Shared helpers for the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators.summaries import Summary
from roomtide.schemas import SENSOR_TOPICS
from roomtide.session import run_in_parallel, new_run_folder
from roomtide.sources.catalog import Warehouse
from roomtide.sources.table import DAY_COLUMN
from roomtide.streaming.arrival import OrderedLog
from roomtide.streaming.runner import StreamSchedule, start_outbox_sink, await_queries
from roomtide.streaming.totals import start_totals_sink

# Default reference time for queries. Override it with the ``now`` parameter.
AS_OF = datetime(2026, 3, 12, 12, tzinfo=UTC)


def create_run_warehouse(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    """Create a warehouse in the shared folder, seeded with copies of the given tables."""
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"))
    copy_tasks = [
        partial(warehouse.table(name).replace, df) for name, df in tables.items()
    ]
    run_in_parallel(spark, *copy_tasks)
    return warehouse


def available_now_schedule(warehouse: Warehouse) -> StreamSchedule:
    """Return a stream schedule that processes all available input and then stops."""
    return StreamSchedule(f"{warehouse.root}/checkpoints")


def replay_in_arrival_order(
    warehouse: Warehouse, folder: str, topics: Sequence[str] = SENSOR_TOPICS
) -> DataFrame:
    """Replay the message log as a stream in arrival order, one period at a time."""
    return OrderedLog(
        warehouse.spark, folder, topics, available_now_schedule(warehouse), "log"
    ).messages


def run_stream_to_outbox(name: str, stream_df: DataFrame) -> DataFrame:
    """Run a stream to completion into outbox ``name`` of a new warehouse and return its events."""
    warehouse = create_run_warehouse(stream_df.sparkSession)
    await_queries(
        start_outbox_sink(name, stream_df, warehouse, available_now_schedule(warehouse))
    )
    return warehouse.outbox(name).events()


def run_stream_to_totals(name: str, summary: Summary) -> DataFrame:
    """Aggregate a stream to completion into table ``name`` of a new warehouse and return it."""
    warehouse = create_run_warehouse(summary.rows.sparkSession)
    await_queries(
        start_totals_sink(name, summary, warehouse, available_now_schedule(warehouse))
    )
    return warehouse.table(name).read().drop("stream", DAY_COLUMN)
