"""Sensor node status and offline detection based on heartbeats."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    MINUTE,
    timestamp_literal,
    shift_timestamp,
    format_utc,
)
from roomtide.functions.payloads import to_payload, with_parsed_body
from roomtide.operators.episodes import sessionize
from roomtide.operators.summaries import Measure, Summary
from roomtide.schemas import HEARTBEAT_PAYLOAD_SCHEMA, HEARTBEAT_TOPIC

HEARTBEAT_TIMEOUT = 15 * MINUTE

_REPORT_FIELDS = ("room_id", "firmware_version", "signal_strength", "uptime_seconds")


def filter_heartbeats(messages: DataFrame) -> DataFrame:
    """Return heartbeat messages that have a message key, aliased as ``node_id``."""
    heartbeats_df = messages.filter(
        (F.col("topic") == HEARTBEAT_TOPIC) & F.col("msg_key").isNotNull()
    )
    return heartbeats_df.select(
        F.col("msg_key").alias("node_id"), "received_at", "message_id", "payload"
    )


def parse_heartbeat_reports(messages: DataFrame) -> DataFrame:
    """Parse each heartbeat into a ``report`` struct, which is null if the payload has no room id.

    The struct sorts by arrival time, so ``F.max`` selects the latest report.
    """
    report = F.struct(
        "received_at", "message_id", *[f"body.{name}" for name in _REPORT_FIELDS]
    )
    return with_parsed_body(
        filter_heartbeats(messages), HEARTBEAT_PAYLOAD_SCHEMA
    ).select(
        "node_id",
        "received_at",
        F.when(F.isnotnull("body.room_id"), report).alias("report"),
    )


def summarize_latest_reports(messages: DataFrame) -> Summary:
    """Summarize each node's last heartbeat time and latest valid report."""
    return Summary(
        parse_heartbeat_reports(messages),
        ["node_id"],
        {
            "last_heartbeat": Measure(F.max("received_at"), F.max),
            "report": Measure(F.max("report"), F.max),
        },
        {name: F.col(f"report.{name}") for name in _REPORT_FIELDS},
    )


def compute_node_status(
    reports: DataFrame, now: datetime, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Add ``is_online`` to the result of ``summarize_latest_reports``.

    The flag depends on the current time, so it is computed on read rather than stored.
    """
    is_online = F.col("last_heartbeat") > timestamp_literal(now - timeout)
    return reports.select(
        "node_id",
        "room_id",
        "last_heartbeat",
        is_online.alias("is_online"),
        *_REPORT_FIELDS[1:],
    )


def build_offline_event_columns(last_seen_col: str, timeout: timedelta) -> list[Column]:
    """Build the columns of an offline event, detected ``timeout`` after a node's last heartbeat."""
    return [
        F.col("node_id"),
        F.col(last_seen_col).alias("last_seen"),
        shift_timestamp(last_seen_col, timeout).alias("detected_at"),
        F.lit("heartbeat_timeout").alias("reason"),
    ]


def build_offline_payload() -> Column:
    """Build the JSON sent to admins, whose dashboards expect the detection time in ``lastSeen``."""
    detected_at = format_utc("detected_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return to_payload(
        F.col("node_id").alias("nodeId"), "reason", detected_at.alias("lastSeen")
    )


def with_last_known_room(events: DataFrame, known_rooms: DataFrame) -> DataFrame:
    """Forward-fill a null ``room_id`` per node, falling back to ``known_rooms``."""
    node_window = Window.partitionBy("node_id").orderBy("last_seen")
    fallback_df = known_rooms.select("node_id", F.col("room_id").alias("_known"))
    room_id = F.coalesce(
        F.last("room_id", ignorenulls=True).over(node_window), "_known"
    )
    return (
        events.join(fallback_df, "node_id", "left")
        .withColumn("room_id", room_id)
        .drop("_known")
    )


def detect_offline_events(
    messages: DataFrame, now: datetime, timeout: timedelta = HEARTBEAT_TIMEOUT
) -> DataFrame:
    """Return an offline event for each heartbeat gap longer than ``timeout``, up to ``now``."""
    sessions_df = sessionize(
        filter_heartbeats(messages), ["node_id"], "received_at", timeout
    )
    events_df = sessions_df.select(build_offline_event_columns("ended_at", timeout))
    return events_df.filter(F.col("detected_at") <= timestamp_literal(now))
