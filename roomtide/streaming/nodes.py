"""Notify admins when a sensor node's heartbeats stop."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import as_utc, format_interval
from roomtide.plans import nodes
from roomtide.plans.sessions import with_connected_count
from roomtide.sources.catalog import Warehouse
from roomtide.sources.folder import Folder
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.lateness import PARTITION_DRIFT
from roomtide.streaming.runner import StreamSchedule, require_no_dropped_rows, start


def watch_nodes(
    messages: DataFrame,
    warehouse: Warehouse,
    schedule: StreamSchedule,
    now: datetime | None = None,
    timeout: timedelta = nodes.HEARTBEAT_TIMEOUT,
    admins: Callable[[], DataFrame] | None = None,
    feeders: Sequence[StreamingQuery] = (),
) -> None:
    """Publish a JSON event to the outbox ``node_offline`` whenever a node times out.

    Each online period of a node is a session window closed by the watermark, so ``messages`` must
    be in arrival order. Heartbeats from other nodes advance the watermark. To detect a total
    outage, a synthetic clock tick also advances it, but only after this query and the upstream
    ``feeders`` that write its input have caught up, so a backlog causes no false alerts.

    If the schedule has no ``every``, this returns once caught up. ``now`` is then the time up to
    which the log is complete; without it, windows that no later heartbeat has closed stay open.

    ``admins`` returns the admin connection spans, used to count the admins notified of each event.
    """
    spark = messages.sparkSession
    tick_folder = Folder(spark, f"{schedule.checkpoint}/node_clock")
    tick_folder.create()
    ticks = spark.readStream.schema("received_at timestamp").csv(tick_folder.root)
    offline_events = (
        nodes.parse_heartbeat_reports(messages)
        .unionByName(ticks, allowMissingColumns=True)
        .withWatermark("received_at", format_interval(PARTITION_DRIFT))
        .groupBy("node_id", F.session_window("received_at", format_interval(timeout)))
        .agg(F.max("received_at").alias("last_seen"), F.max("report").alias("report"))
        .select(
            *nodes.build_offline_event_columns("last_seen", timeout), "report.room_id"
        )
    )
    interval_schedule = replace(schedule, every=schedule.every or timedelta(0))
    write_batch = _make_offline_publisher(offline_events, warehouse, admins)
    query = start(
        "node_offline", offline_events, write_batch, interval_schedule, mode="append"
    )

    def advance_watermark(target_time: datetime | None, max_lag: timedelta) -> None:
        for active_query in (*feeders, query):
            active_query.processAllAvailable()
        require_no_dropped_rows(query)
        watermark = query.lastProgress and query.lastProgress.eventTime.get("watermark")
        if target_time and (
            not watermark or datetime.fromisoformat(watermark) < target_time - max_lag
        ):
            tick_folder.write_text(
                f"{uuid.uuid4().hex}.csv", (target_time + PARTITION_DRIFT).isoformat()
            )
            query.processAllAvailable()

    try:
        while schedule.every and not query.awaitTermination(
            schedule.every.total_seconds()
        ):
            advance_watermark(
                datetime.now(UTC) - PARTITION_DRIFT, max_lag=PARTITION_DRIFT
            )
        if not schedule.every:
            advance_watermark(now and as_utc(now), max_lag=timedelta(0))
    finally:
        query.stop()


def _make_offline_publisher(
    offline_events: DataFrame,
    warehouse: Warehouse,
    admins: Callable[[], DataFrame] | None,
) -> Callable[[DataFrame, MicroBatch], None]:
    """Return a batch writer that publishes offline events.

    A node may report no room for an entire online period, so ``node_rooms`` stores its last known
    room as a fallback.
    """
    outbox = warehouse.outbox("node_offline")
    node_rooms_table = warehouse.table("node_rooms")
    outbox_columns = {
        "payload": nodes.build_offline_payload(),
        "admins_notified": F.lit(None).cast("bigint"),
    }
    outbox.create(offline_events.withColumns(outbox_columns).schema)
    node_rooms_table.create(offline_events.select("node_id", "room_id").schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        enriched = nodes.with_last_known_room(
            batch_df.filter(F.isnotnull("node_id")), node_rooms_table.read()
        )
        events = enriched.withColumns(outbox_columns)
        if admins:
            events = with_connected_count(
                events, admins(), "detected_at", "admins_notified"
            )
        outbox.publish(events, batch)
        by_node = batch_df.filter(F.isnotnull("room_id")).groupBy("node_id")
        node_rooms_table.upsert(
            by_node.agg(F.max_by("room_id", "last_seen").alias("room_id")), batch
        )

    return write_batch
