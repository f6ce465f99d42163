"""Streaming commands, which run until stopped or, with ``--once``, until they have caught up."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomtide.cli.options import Job, command
from roomtide.plans import messages, rollups
from roomtide.plans.nodes import summarize_latest_reports
from roomtide.plans.windows import convert_updates_to_readings
from roomtide.schemas import HEARTBEAT_TOPIC
from roomtide.sources.connectors import forward_to_kafka, read_kafka_stream
from roomtide.sources.folder import Folder
from roomtide.sources.inputs import is_warehouse_table, read_table_stream
from roomtide.streaming import sensors
from roomtide.streaming.arrival import OrderedLog
from roomtide.streaming.hourly import start_readings_rollup, start_hourly_occupancy
from roomtide.streaming.lateness import get_rejected_events
from roomtide.streaming.nodes import watch_nodes
from roomtide.streaming.register import start_room_registration
from roomtide.streaming.relay import start_relay
from roomtide.streaming.runner import StreamSchedule, start_outbox_sink, await_queries
from roomtide.streaming.spans import Subscriptions, build_admin_connection_spans
from roomtide.streaming.totals import start_totals_sink

_SCHEDULE_OPTIONS = ("--warehouse", "--checkpoint", "--every", "--once")
STREAM_OPTIONS = ("--data", *_SCHEDULE_OPTIONS, "--files-per-batch")
_SENSOR_OPTIONS = (*STREAM_OPTIONS, "--kafka", "--topics")


@command(*_SENSOR_OPTIONS, "--window", "--limits", "--tolerance", "--now")
def sensor_stream(job: Job) -> None:
    """Process sensor messages into stored readings, room state, room updates and alerts."""
    sensors.log_active_term(lambda: job.read("academic_terms"), job.moment.date())
    _run_window_aggregations(
        job, [*sensors.ALL_SINKS, sensors.alerts_table_sink(partial(job.read, "rooms"))]
    )


@command(*_SENSOR_OPTIONS, "--window", "--limits", "--tolerance")
def partial_windows(job: Job) -> None:
    """Append the current aggregates of each updated window without storing readings."""
    _run_window_aggregations(job, sensors.PARTIAL_WINDOW_SINKS)


@command("--data", *_SCHEDULE_OPTIONS, "--kafka", "--topics")
def room_register(job: Job) -> None:
    """Register rooms on their first event and publish events enriched with room details."""
    stream, upstream_queries = _read_ordered_message_stream(job, job.topics)
    await_queries(
        start_room_registration(stream, job.store, build_schedule(job), job.topics),
        *upstream_queries,
    )


@command(*_SENSOR_OPTIONS)
def monitor_ingest(job: Job) -> None:
    """Record dead letters, ingest counters and approximate active sensor counts."""
    stream = _read_message_stream(job, job.topics)
    sink_args = (job.store, build_schedule(job))
    await_queries(
        start_outbox_sink(
            "dead_letters", messages.dead_letters(stream, job.topics), *sink_args
        ),
        start_totals_sink(
            "ingest_counters",
            messages.summarize_ingest_counts(stream, job.topics),
            *sink_args,
        ),
        start_totals_sink(
            "active_sensors", messages.active_sensors(stream, job.topics), *sink_args
        ),
    )


@command(*STREAM_OPTIONS, "--kafka")
def node_status(job: Job) -> None:
    """Track each sensor node's latest heartbeat and report."""
    reports = summarize_latest_reports(_read_message_stream(job, [HEARTBEAT_TOPIC]))
    await_queries(
        start_totals_sink("node_reports", reports, job.store, build_schedule(job))
    )


@command("--data", *_SCHEDULE_OPTIONS, "--kafka", "--timeout", "--now")
def node_offline(job: Job) -> None:
    """Notify admins when a sensor node's heartbeat times out."""
    stream, upstream_queries = _read_ordered_message_stream(job, [HEARTBEAT_TOPIC])
    has_sessions = Folder(job.spark, job.data).exists("user_requests.parquet")
    admin_spans = (
        build_admin_connection_spans(job.read, job.store).current
        if has_sessions
        else None
    )
    watch_nodes(
        stream,
        job.store,
        build_schedule(job),
        job.now,
        job.timeout,
        admin_spans,
        upstream_queries,
    )


@command("--data", *_SCHEDULE_OPTIONS)
def relay(job: Job) -> None:
    """Deliver room updates from the sensor stream to the sessions subscribed to each room."""
    updates = convert_updates_to_readings(job.store.outbox("room_updates").follow())
    await_queries(
        start_relay(
            updates, Subscriptions(job.read, job.store), job.store, build_schedule(job)
        )
    )


@command(*_SCHEDULE_OPTIONS)
def hourly_readings(job: Job) -> None:
    """Update the hourly rollup as readings are written to the warehouse."""
    await_queries(
        start_readings_rollup(
            "hourly_readings", rollups.hourly, job.store, build_schedule(job)
        )
    )


@command(*STREAM_OPTIONS)
def hourly_occupancy(job: Job) -> None:
    """Maintain hourly occupancy per room from warehouse readings, falling back to --data."""

    def compute_rollup(readings: DataFrame) -> DataFrame:
        return rollups.with_utilization(
            rollups.compute_hourly_occupancy(readings), job.read("rooms")
        )

    sink_args = (job.store, build_schedule(job))
    if is_warehouse_table(job.spark, job.warehouse, "sensor_readings"):
        await_queries(
            start_readings_rollup("room_hourly_occupancy", compute_rollup, *sink_args)
        )
    else:
        readings_stream = read_table_stream(
            job.spark, job.data, "sensor_readings", job.files_per_batch
        )
        await_queries(
            start_hourly_occupancy(
                readings_stream, partial(job.read, "rooms"), *sink_args
            )
        )


@command("outbox", "--warehouse", "--checkpoint", "--to-kafka", "--to-topic")
def forward(job: Job) -> None:
    """Forward outbox events to a Kafka topic, keyed by room."""
    events = job.store.outbox(job.outbox).follow()
    checkpoint = f"{job.checkpoint}/forward_{job.outbox}"
    await_queries(
        forward_to_kafka(events, "room_id", job.to_kafka, job.to_topic, checkpoint)
    )


def build_schedule(job: Job) -> StreamSchedule:
    """Build the checkpoint and trigger settings from the job's streaming options."""
    return StreamSchedule(job.checkpoint, None if job.once else job.every)


def _run_window_aggregations(job: Job, sinks: Sequence[sensors.SinkFactory]) -> None:
    sink_args = (job.store, build_schedule(job))
    if job.tolerance:
        stream, auxiliary_queries = _read_ordered_message_stream(job, job.topics)
        if sensors.stored_readings in sinks:
            rejected_events = get_rejected_events(stream, job.topics, job.tolerance)
            auxiliary_queries.append(
                start_outbox_sink("late_events", rejected_events, *sink_args)
            )
    else:
        stream = _read_message_stream(job, job.topics)
        auxiliary_queries = []
    windowing = sensors.WindowingConfig(
        job.topics, job.window, job.limits, job.tolerance
    )
    read_rooms = partial(job.read, "rooms")
    query = sensors.start_sensor_job(
        stream, read_rooms, *sink_args, sinks, windowing, job.command
    )
    await_queries(query, *auxiliary_queries)


def _read_message_stream(job: Job, topics: Sequence[str]) -> DataFrame:
    if job.kafka:
        return read_kafka_stream(job.spark, job.kafka, topics)
    return read_table_stream(
        job.spark, job.data, "broker_messages", job.files_per_batch
    )


def _read_ordered_message_stream(
    job: Job, topics: Sequence[str]
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return the message stream in arrival order and the upstream queries that must run with it."""
    if job.kafka:
        return read_kafka_stream(job.spark, job.kafka, topics), []
    ordered_log = OrderedLog(
        job.spark, job.data, topics, build_schedule(job), job.command
    )
    return ordered_log.messages, [ordered_log.sorter]
