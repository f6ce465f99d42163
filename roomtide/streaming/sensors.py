"""Aggregate sensor messages into windows, storing and publishing them incrementally.

A window is re-emitted whenever an event changes it, however late, so in every sink the latest
version of a row supersedes the earlier ones. The running aggregates are stored in the table
``window_totals`` rather than in the streaming state store.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomtide.functions.anomaly import DEFAULT_THRESHOLDS, AnomalyThreshold
from roomtide.operators.summaries import Measure
from roomtide.plans import windows
from roomtide.plans.calendar import get_active_terms
from roomtide.plans.messages import parse_sensor_events, with_room_details
from roomtide.plans.room_state import build_state_records
from roomtide.schemas import SENSOR_TOPICS, TABLE_SCHEMAS
from roomtide.session import run_in_parallel
from roomtide.sources.catalog import Warehouse
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.lateness import get_on_time_events
from roomtide.streaming.runner import StreamSchedule, launch, start
from roomtide.streaming.totals import TotalsTable
from roomtide.warehouse.alerts import sync_live_alerts

log = logging.getLogger(__name__)

# Writes the windows changed by one micro-batch; ``earlier_type`` is their previous anomaly type.
BatchWriter = Callable[[DataFrame, MicroBatch], object]
# Creates a sink, given the warehouse and a DataFrame with the schema of the changed windows.
SinkFactory = Callable[[Warehouse, DataFrame], BatchWriter]


@dataclass(frozen=True)
class WindowingConfig:
    """Settings for aggregating messages into windowed readings.

    By default every event is included, however late. With a ``tolerance``, only on-time events
    are included and retries are deduplicated; see ``roomtide.streaming.lateness``.
    """

    topics: Sequence[str] = SENSOR_TOPICS
    window: timedelta = windows.WINDOW_DURATION
    limits: Sequence[AnomalyThreshold] = DEFAULT_THRESHOLDS
    tolerance: timedelta | None = None

    def events(self, messages: DataFrame) -> DataFrame:
        """Parse messages into the events to aggregate, applying ``tolerance`` if set."""
        if self.tolerance is None:
            return parse_sensor_events(messages, self.topics)
        return get_on_time_events(messages, self.topics, self.tolerance)

    def readings(self, messages: DataFrame, rooms: DataFrame) -> DataFrame:
        """Compute windowed readings from a static message log or, with a tolerance, a stream."""
        events = with_room_details(self.events(messages), rooms)
        return windows.compute_windowed_readings(events, self.window, self.limits)


def log_active_term(read_terms: Callable[[], DataFrame], today: date) -> str | None:
    """Log the academic term that contains ``today`` and return its name.

    The term is informational only, so a missing calendar must not fail the job.
    """
    try:
        term = get_active_terms(read_terms(), today, today).first()
    except PySparkException as error:
        log.warning("could not read the academic terms: %s", error)
        return None
    if term is None:
        log.info("no academic term is active on %s", today)
        return None
    log.info(
        "active academic term: %s, %s to %s",
        term.term_name,
        term.start_date,
        term.end_date,
    )
    return term.term_name


def stored_readings(warehouse: Warehouse, like: DataFrame) -> BatchWriter:
    """Return a writer that upserts one row per window into the table ``sensor_readings``."""
    table = warehouse.table("sensor_readings")
    columns = [*windows.READING_COLUMNS, "created_at"]
    table.create(like.select(columns).schema)
    return lambda changed_windows, batch: table.upsert(
        changed_windows.select(columns), batch
    )


def room_state(warehouse: Warehouse, like: DataFrame) -> BatchWriter:
    """Return a writer that upserts one record per room into the table ``room_state``."""
    table = warehouse.table("room_state")
    table.create(build_state_records(like).schema)

    def write_batch(changed_windows: DataFrame, batch: MicroBatch) -> None:
        table.upsert(
            build_state_records(
                changed_windows, table.read() if table.parts() else None
            ),
            batch,
        )

    return write_batch


def alerts_table_sink(read_rooms: Callable[[], DataFrame]) -> SinkFactory:
    """Return a sink factory for the table ``alerts``, where admins resolve alerts by published ID."""

    def create_writer(warehouse: Warehouse, like: DataFrame) -> BatchWriter:
        for schema in (
            StructType.fromDDL(TABLE_SCHEMAS["alerts"]),
            windows.build_window_alerts(like).schema,
        ):
            warehouse.table("alerts").create(schema)
        return lambda changed_windows, batch: sync_live_alerts(
            warehouse, changed_windows, read_rooms()
        )

    return create_writer


def outbox_sink(
    name: str, build_events: Callable[[DataFrame], DataFrame]
) -> SinkFactory:
    """Return a sink factory that publishes events built from changed windows to the outbox ``name``."""

    def create_writer(warehouse: Warehouse, like: DataFrame) -> BatchWriter:
        outbox = warehouse.outbox(name)
        outbox.create(build_events(like).schema)
        return lambda changed_windows, batch: outbox.publish(
            build_events(changed_windows), batch
        )

    return create_writer


_WITHDRAWALS_SINK = outbox_sink("alert_withdrawals", windows.withdrawal_events)

# ALL_SINKS publishes an alert for every anomalous row written; ALERT_SINKS only on a type change.
ALL_SINKS = (
    stored_readings,
    room_state,
    outbox_sink("room_updates", windows.room_updates),
    outbox_sink("alerts", windows.alert_events),
    _WITHDRAWALS_SINK,
)
ALERT_SINKS = (
    outbox_sink(
        "alerts",
        lambda df: windows.alert_events(windows.filter_anomaly_type_changes(df)),
    ),
    _WITHDRAWALS_SINK,
)
PARTIAL_WINDOW_SINKS = (
    outbox_sink("partial_windows", lambda df: df.select(*windows.READING_COLUMNS)),
)


def start_sensor_job(
    messages: DataFrame,
    read_rooms: Callable[[], DataFrame],
    warehouse: Warehouse,
    schedule: StreamSchedule,
    sinks: Sequence[SinkFactory] = ALL_SINKS,
    windowing: WindowingConfig = WindowingConfig(),
    name: str = "sensor_job",
) -> StreamingQuery:
    """Aggregate a message stream into windows and write each batch's changes to ``sinks``.

    Rooms are reloaded for every batch, so a newly registered room takes effect immediately.
    """
    summary = windows.summarize_windows(windowing.events(messages), windowing.window)
    # Only stored totals have an anomaly type, so the merge carries it over as the previous type.
    anomaly_type_measure = Measure(F.lit(None).cast("string"), F.max)
    summary = summary._replace(
        measures={**summary.measures, "anomaly_type": anomaly_type_measure}
    )

    def flag_anomalies(merged: DataFrame) -> DataFrame:
        with_previous_type = merged.withColumnRenamed("anomaly_type", "earlier_type")
        readings = windows.with_anomaly_columns(
            with_previous_type, windowing.window, windowing.limits
        )
        return readings.withColumn("created_at", F.current_timestamp())

    table = warehouse.table("window_totals")
    totals = TotalsTable(table, summary, flag_anomalies)
    writers = [create_writer(warehouse, table.read(days=())) for create_writer in sinks]

    def write_batch(events: DataFrame, batch: MicroBatch) -> None:
        changed_windows = totals.add(
            windows.fill_missing_building(summary.partial(events), read_rooms()), batch
        )
        run_in_parallel(
            warehouse.spark,
            *[partial(writer, changed_windows, batch) for writer in writers],
        )

    # Only deduplication is stateful, and a stateful batch must be cached so it is computed once.
    return (launch if windowing.tolerance is None else start)(
        name, summary.rows, write_batch, schedule
    )
