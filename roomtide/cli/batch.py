"""Batch commands that load and maintain the warehouse and run named queries."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from roomtide.cli.options import Job, command
from roomtide.plans.attendance import build_congestion_dataset
from roomtide.queries import get_named_queries
from roomtide.sources.catalog import TABLE_LAYOUTS
from roomtide.sources.connectors import append_jdbc, read_jdbc
from roomtide.sources.inputs import read_table, read_tables_by_name
from roomtide.sources.table import DAY_COLUMN
from roomtide.streaming.sensors import WindowingConfig
from roomtide.warehouse import alerts, calendar, master_data, readings, views
from roomtide.warehouse.sql import execute_sql

_PATH_OPTIONS = ("--data", "--warehouse")


@command(*_PATH_OPTIONS)
def load(job: Job) -> None:
    """Initialize the warehouse and load buildings, rooms, terms and holidays."""
    master_data.load(
        job.store, read_tables_by_name(job.spark, job.data, master_data.MASTER_TABLES)
    )


@command(*_PATH_OPTIONS)
def load_calendar(job: Job) -> None:
    """Validate calendar events and store them under their academic terms."""
    events = read_table(job.spark, job.data, "calendar_events")
    calendar.load_events(job.store, events, job.read("academic_terms"))


@command("table", *_PATH_OPTIONS)
def import_table(job: Job) -> None:
    """Merge an input table, such as historical readings, into the warehouse without transforming it."""
    job.store.table(job.table).merge(read_table(job.spark, job.data, job.table))


@command("table", "--warehouse", "--jdbc", "--jdbc-options")
def import_jdbc(job: Job) -> None:
    """Merge a database table into the warehouse table of the same name."""
    job.store.table(job.table).merge(
        read_jdbc(job.spark, job.jdbc, job.table, job.jdbc_options)
    )


@command("table", "--warehouse", "--jdbc", "--jdbc-options")
def export_jdbc(job: Job) -> None:
    """Append a warehouse table to the database table of the same name."""
    df = job.store.table(job.table).read().drop(DAY_COLUMN)
    append_jdbc(df, job.jdbc, job.table, job.jdbc_options)


@command(*_PATH_OPTIONS)
def register_rooms(job: Job) -> None:
    """Register rooms that send events but are missing from the rooms table."""
    master_data.register_reporting_rooms(job.store, job.read("broker_messages"))


@command(*_PATH_OPTIONS)
def delete_buildings(job: Job) -> None:
    """Apply admin requests to delete buildings, cascading to their rooms, alerts and predictions."""
    master_data.delete_buildings(job.store, job.read("user_requests"))


@command(*_PATH_OPTIONS, "--topics", "--window", "--limits")
def backfill_readings(job: Job) -> None:
    """Backfill readings by replaying the message log, repairing windows after an outage."""
    windowing = WindowingConfig(job.topics, job.window, job.limits)
    readings.backfill(
        job.store, windowing.readings(job.read("broker_messages"), job.read("rooms"))
    )


@command(*_PATH_OPTIONS)
def backfill_alerts(job: Job) -> None:
    """Insert missing alerts for anomalous readings."""
    alerts.backfill_alerts(job.store, job.read("sensor_readings"), job.read("rooms"))


@command(*_PATH_OPTIONS)
def resolve_alerts(job: Job) -> None:
    """Apply admin requests to resolve alerts."""
    alerts.apply_resolutions(job.store, job.read("user_requests"))


@command("--warehouse")
def deduplicate(job: Job) -> None:
    """Deduplicate stored readings, keeping the latest version of each window."""
    readings.deduplicate_readings(job.store)


@command("--warehouse", "--after-days", "--now")
def compact(job: Job) -> None:
    """Compact old daily partitions of readings into a few sorted, compressed files."""
    readings.compact(job.store, job.moment, job.after_days)


@command("--warehouse", "--min-parts")
def consolidate(job: Job) -> None:
    """Merge the small part directories written by streams. Safe to run while streams are active."""
    for name in TABLE_LAYOUTS:
        job.store.table(name).consolidate(job.min_parts)


@command("--warehouse", "--keep-days", "--now")
def retention(job: Job) -> None:
    """Drop daily partitions of readings that are older than the retention period."""
    readings.apply_retention(job.store, job.moment, job.keep_days)


@command("table", "--warehouse")
def unused_folders(job: Job) -> None:
    """Print a table's unreferenced directories. Run only while no job is writing to the table."""
    for path in job.store.table(job.table).unused_paths():
        print(path)


@command("--warehouse", "--now")
def refresh_views(job: Job) -> None:
    """Refresh the materialized occupancy, anomaly and energy views."""
    readings_df = job.store.table("sensor_readings").read()
    for name in views.VIEWS:
        views.refresh_view(job.store, name, readings_df, job.moment)


@command(*_PATH_OPTIONS)
def normalize_devices(job: Job) -> None:
    """Store camelCase device messages in the common event schema and count rejected messages."""
    views.store_device_messages(job.store, job.read("broker_messages"))


@command(*_PATH_OPTIONS)
def export_congestion(job: Job) -> None:
    """Export fresh half-hourly training data for the canteen and library models."""
    table_names = [
        "sensor_readings",
        "rooms",
        "public_holidays",
        "calendar_events",
        "academic_terms",
    ]
    views.export_congestion(
        job.store, build_congestion_dataset(*map(job.read, table_names))
    )


@command()
def list_queries(job: Job) -> None:
    """Print the named queries."""
    for name, query_fn in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


@command("query", "--data", "--output", "--now")
def query(job: Job) -> None:
    """Run a named query against a directory of input tables or a warehouse."""
    query_fn = get_named_queries()[job.query]
    should_pass_now = job.now and "now" in inspect.signature(query_fn).parameters
    _write_or_show(
        job,
        query_fn(
            job.spark, job.data, **({"now": job.moment} if should_pass_now else {})
        ),
    )


@command("statement", "--warehouse", "--output", "--now")
def sql(job: Job) -> None:
    """Run a SQL query against the warehouse's tables and views."""
    _write_or_show(job, execute_sql(job.store, job.statement, job.moment))


def _write_or_show(job: Job, result: DataFrame) -> None:
    if job.output:
        result.write.parquet(job.output)
    else:
        result.show()
