"""Deliver room updates to the dashboard sessions subscribed to each room."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomtide.plans.sessions import compute_deliveries
from roomtide.schemas import DELIVERY_SCHEMA
from roomtide.session import run_in_parallel
from roomtide.sources.catalog import Warehouse
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.runner import StreamSchedule, start
from roomtide.streaming.spans import Subscriptions


def start_relay(
    readings: DataFrame,
    subscriptions: Subscriptions,
    warehouse: Warehouse,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Publish to the outbox ``deliveries``, with per-batch update counts in ``relay_progress``."""
    delivery_outbox = warehouse.outbox("deliveries")
    progress_outbox = warehouse.outbox("relay_progress")
    delivery_outbox.create(StructType.fromDDL(DELIVERY_SCHEMA))

    def write_batch(updates: DataFrame, batch: MicroBatch) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda: delivery_outbox.publish(
                compute_deliveries(updates, subscriptions.spans()), batch
            ),
            lambda: progress_outbox.publish(
                updates.agg(F.count("*").alias("updates_handled")), batch
            ),
        )

    published_readings = readings.filter(F.col("created_at").isNotNull()).select(
        "room_id", "sensor_type", "ts", "avg_value", "anomaly_flag", "created_at"
    )
    return start("relay", published_readings, write_batch, schedule)
