"""Queries over the sensor messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.clock import SECOND, as_utc
from roomtide.plans import messages, rollups
from roomtide.plans.room_state import explode_record_fields, explode_sensor_states
from roomtide.plans.windows import (
    READING_COLUMNS,
    WINDOW_DURATION,
    get_active_alerts,
    compute_window_versions,
)
from roomtide.queries.common import (
    AS_OF,
    available_now_schedule,
    create_run_warehouse,
    replay_in_arrival_order,
    run_stream_to_outbox,
    run_stream_to_totals,
)
from roomtide.sources.catalog import Warehouse
from roomtide.sources.inputs import (
    read_table,
    read_tables,
    read_table_stream,
    read_tables_by_name,
)
from roomtide.sources.table import DAY_COLUMN
from roomtide.streaming import sensors
from roomtide.streaming.hourly import start_readings_rollup
from roomtide.streaming.lateness import LATENESS_TOLERANCE, get_rejected_events
from roomtide.streaming.register import start_room_registration
from roomtide.streaming.runner import (
    start_outbox_sink,
    start_table_sink,
    drain_and_stop,
    await_queries,
)
from roomtide.warehouse.views import store_device_messages


def sensor_stream_job(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the main streaming job and return its 5-second readings with anomaly flags.

    The readings are stored and also published as room state and events.
    """
    today = as_utc(now).date()
    sensors.log_active_term(lambda: read_table(spark, folder, "academic_terms"), today)
    warehouse = _run_sensor_job(spark, folder, sensors.ALL_SINKS)
    return warehouse.table("sensor_readings").read().select(*READING_COLUMNS)


def room_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's live state: the latest window per sensor type."""
    warehouse = _run_sensor_job(spark, folder, [sensors.room_state])
    return explode_sensor_states(warehouse.table("room_state").read())


def room_state_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's live state, flattened into the string fields that dashboards read."""
    warehouse = _run_sensor_job(spark, folder, [sensors.room_state])
    return explode_record_fields(warehouse.table("room_state").read())


def anomaly_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a critical alert for each window whose final mean breaches a threshold."""
    warehouse = _run_sensor_job(spark, folder, sensors.ALERT_SINKS)
    return get_active_alerts(warehouse.table("window_totals").read())


def live_partial_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partial aggregates of updated windows, one ``batch`` every five seconds."""
    warehouse = create_run_warehouse(spark)
    inputs = replay_in_arrival_order(warehouse, folder), partial(
        read_table, spark, folder, "rooms"
    )
    schedule = replace(available_now_schedule(warehouse), every=WINDOW_DURATION)
    drain_and_stop(
        sensors.start_sensor_job(
            *inputs, warehouse, schedule, sensors.PARTIAL_WINDOW_SINKS
        )
    )
    return warehouse.outbox("partial_windows").read().select("batch", *READING_COLUMNS)


def live_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an hourly rollup of the running sensor job's readings, including corrections."""
    warehouse = create_run_warehouse(spark)
    inputs = replay_in_arrival_order(warehouse, folder), partial(
        read_table, spark, folder, "rooms"
    )
    schedule = replace(available_now_schedule(warehouse), every=SECOND)
    drain_and_stop(
        sensors.start_sensor_job(
            *inputs, warehouse, schedule, [sensors.stored_readings]
        ),
        start_readings_rollup("hourly_readings", rollups.hourly, warehouse, schedule),
    )
    return warehouse.table("hourly_readings").read().drop(DAY_COLUMN)


def live_room_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register new rooms from the stream and enrich each event with room details as of arrival."""
    warehouse = create_run_warehouse(
        spark, **read_tables_by_name(spark, folder, ["rooms", "buildings"])
    )
    stream_df = replay_in_arrival_order(warehouse, folder)
    await_queries(
        start_room_registration(stream_df, warehouse, available_now_schedule(warehouse))
    )
    return warehouse.outbox("placed_events").events()


def partial_window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct from the message log every version of each window sent to dashboards."""
    messages_df, rooms_df = read_tables(spark, folder, "broker_messages", "rooms")
    events_df = messages.parse_sensor_events(messages_df, keep=["received_at"])
    return compute_window_versions(messages.with_room_details(events_df, rooms_df))


def late_sensor_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that arrived more than ten minutes late or early, to diagnose clock skew."""
    return get_rejected_events(read_table(spark, folder, "broker_messages"))


def sensor_windows_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate on-time events into windows with bounded state, deduplicating retries."""
    warehouse = create_run_warehouse(spark)
    stream_df = replay_in_arrival_order(warehouse, folder)
    windowing = sensors.WindowingConfig(tolerance=LATENESS_TOLERANCE)
    readings_df = windowing.readings(stream_df, read_table(spark, folder, "rooms"))
    schedule = replace(available_now_schedule(warehouse), counts_state=False)
    await_queries(
        start_table_sink("sensor_readings", readings_df, warehouse, schedule),
        start_outbox_sink(
            "late_events", get_rejected_events(stream_df), warehouse, schedule
        ),
    )
    return (
        warehouse.table("sensor_readings")
        .read()
        .select(
            "window_start",
            "window_end",
            "room_id",
            "building_id",
            "sensor_type",
            "avg_value",
            "min_value",
            "max_value",
            "sample_count",
        )
    )


def sensor_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sensor messages that have all four required fields into typed events."""
    return messages.parse_sensor_events(read_table(spark, folder, "broker_messages"))


def sensor_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return sensor messages that cannot be parsed into events, with the rejection reason."""
    dead_letters_df = messages.dead_letters(
        read_table_stream(spark, folder, "broker_messages")
    )
    return run_stream_to_outbox("dead_letters", dead_letters_df)


def device_message_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize camelCase device messages to the common event schema; count rejects by reason."""
    return store_device_messages(
        create_run_warehouse(spark), read_table(spark, folder, "broker_messages")
    )


def sensor_event_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the event stream with room details, keeping events from unknown rooms."""
    events_df = messages.parse_sensor_events(
        read_table_stream(spark, folder, "broker_messages")
    )
    events_df = events_df.select(
        "message_id", "ts", "room_id", "building_id", "sensor_type", "raw_value"
    )
    enriched_df = messages.with_room_details(
        events_df, read_table(spark, folder, "rooms")
    )
    return run_stream_to_outbox(
        "events", enriched_df.select(*events_df.columns, "room_type", "room_known")
    )


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return received, accepted and dropped counts and latency per topic partition and minute."""
    counts = messages.summarize_ingest_counts(
        read_table_stream(spark, folder, "broker_messages")
    )
    return run_stream_to_totals("ingest_counters", counts)


def active_sensors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active sensors and rooms per sensor type and 15-minute window."""
    estimates = messages.active_sensors(
        read_table_stream(spark, folder, "broker_messages")
    )
    return run_stream_to_totals("active_sensors", estimates).drop("sensors", "rooms")


def _run_sensor_job(
    spark: SparkSession, folder: str, outputs: Sequence[sensors.SinkFactory]
) -> Warehouse:
    warehouse = create_run_warehouse(spark)
    stream_df = read_table_stream(spark, folder, "broker_messages")
    load_rooms = partial(read_table, spark, folder, "rooms")
    await_queries(
        sensors.start_sensor_job(
            stream_df, load_rooms, warehouse, available_now_schedule(warehouse), outputs
        )
    )
    return warehouse
