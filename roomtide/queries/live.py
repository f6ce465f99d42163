"""Queries for dashboard updates, admin notifications and sensor node status."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import timestamp_literal
from roomtide.plans import nodes, sessions
from roomtide.plans.windows import parse_room_updates, room_updates
from roomtide.queries.common import (
    AS_OF,
    available_now_schedule,
    create_run_warehouse,
    replay_in_arrival_order,
    run_stream_to_outbox,
    run_stream_to_totals,
)
from roomtide.schemas import HEARTBEAT_TOPIC
from roomtide.sources.catalog import Warehouse
from roomtide.sources.inputs import read_table, read_tables, read_table_stream
from roomtide.streaming.nodes import watch_nodes
from roomtide.streaming.relay import start_relay
from roomtide.streaming.runner import await_queries
from roomtide.streaming.spans import Subscriptions, build_admin_connection_spans


def room_update_events(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored reading as a JSON dashboard event and parse it back."""
    updates_df = room_updates(read_table_stream(spark, folder, "sensor_readings"))
    return parse_room_updates(run_stream_to_outbox("room_updates", updates_df))


def live_update_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out each room update to the sessions subscribed to that room at the time."""
    warehouse = create_run_warehouse(spark)
    subscriptions = Subscriptions(partial(read_table, spark, folder), warehouse)
    readings_df = read_table_stream(spark, folder, "sensor_readings")
    await_queries(
        start_relay(
            readings_df, subscriptions, warehouse, available_now_schedule(warehouse)
        )
    )
    return warehouse.outbox("deliveries").events()


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rooms each session is currently subscribed to, directly or via a building."""
    return sessions.get_active_subscriptions(
        *read_tables(spark, folder, "user_requests", "rooms")
    )


def subscribe_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the room state snapshot sent to each new subscriber, as of subscription time."""
    return sessions.build_subscription_snapshots(
        *read_tables(spark, folder, "user_requests", "sensor_readings")
    )


def alert_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count and timing of the alerts each session received while connected."""
    return sessions.summarize_alerts_received(
        *read_tables(spark, folder, "user_requests", "alerts")
    )


def relay_counters(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return connected sessions and total updates, alerts and offline events for each minute."""
    table_names = ["user_requests", "sensor_readings", "alerts", "broker_messages"]
    return sessions.build_monitoring_series(
        *read_tables(spark, folder, *table_names), now
    )


def node_offline_stream(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the node heartbeat timeout events sent to admins up to ``now``."""
    events_df = _run_offline_detection(create_run_warehouse(spark), folder, now)
    return events_df.select("node_id", "last_seen", "detected_at", "reason")


def node_offline_notify(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the JSON event sent for each timeout, with the node's room and admins notified."""
    warehouse = create_run_warehouse(spark)
    admin_spans = build_admin_connection_spans(
        partial(read_table, spark, folder), warehouse
    )
    return _run_offline_detection(warehouse, folder, now, admin_spans.current).drop(
        "reason"
    )


def node_offline_history(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Detect heartbeat timeouts up to ``now`` in batch. The message log may be unordered."""
    return nodes.detect_offline_events(
        read_table(spark, folder, "broker_messages"), now
    )


def node_status_upsert(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert one status row per sensor node from its heartbeats."""
    latest_reports = nodes.summarize_latest_reports(
        read_table_stream(spark, folder, "broker_messages")
    )
    return nodes.compute_node_status(
        run_stream_to_totals("node_reports", latest_reports), now
    )


def _run_offline_detection(
    warehouse: Warehouse,
    folder: str,
    now: datetime,
    admins: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    heartbeats_df = replay_in_arrival_order(warehouse, folder, [HEARTBEAT_TOPIC])
    watch_nodes(
        heartbeats_df, warehouse, available_now_schedule(warehouse), now, admins=admins
    )
    return (
        warehouse.outbox("node_offline")
        .events()
        .filter(F.col("detected_at") <= timestamp_literal(now))
    )
