"""Warehouse catalog: tables, views, quarantine tables and outboxes under one root directory."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.clock import DAY, WEEK
from roomtide.schemas import READING_KEY
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.outbox import Outbox
from roomtide.sources.table import Table
from roomtide.sources.versions import Versions


class TableLayout(NamedTuple):
    """A table's key, optional partitioning timestamp column and partition period in whole days."""

    key: tuple[str, ...]
    split_by: str | None = None
    period: timedelta = DAY


TABLE_LAYOUTS = {
    "buildings": TableLayout(("building_id",)),
    "rooms": TableLayout(("room_id",)),
    "academic_terms": TableLayout(("term_id",)),
    "public_holidays": TableLayout(("holiday_date",)),
    "calendar_events": TableLayout(("event_id",)),
    "term_events": TableLayout(("event_id", "term_id")),
    "alerts": TableLayout(("alert_id",), "triggered_at", WEEK),
    "ml_predictions": TableLayout(("prediction_id",), "ts"),
    "deleted_buildings": TableLayout(("building_id",)),
    "sensor_readings": TableLayout(READING_KEY, "ts"),
    "window_totals": TableLayout(("stream", *READING_KEY), "ts"),
    "hourly_readings": TableLayout(
        ("room_id", "hour_start", "sensor_type"), "hour_start"
    ),
    "room_state": TableLayout(("key",)),
    "room_hourly_occupancy": TableLayout(("room_id", "hour_start"), "hour_start"),
    "node_reports": TableLayout(("node_id",)),
    "node_rooms": TableLayout(("node_id",)),
    "followings": TableLayout(("session_id",)),
    "admin_connections": TableLayout(("session_id",)),
    "ingest_counters": TableLayout(
        ("topic", "topic_partition", "minute_start"), "minute_start"
    ),
    "active_sensors": TableLayout(("sensor_type", "period_start"), "period_start"),
}


class Warehouse:
    """Looks up the datasets stored under ``root`` by name."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, KeyedTable] = {}

    def table(self, name: str) -> KeyedTable:
        """Return one of the tables defined in ``TABLE_LAYOUTS``."""
        if name not in self._tables:
            self._tables[name] = KeyedTable(
                self.spark, f"{self.root}/{name}", *TABLE_LAYOUTS[name]
            )
        return self._tables[name]

    def view(self, name: str) -> Table:
        """Return a materialized view, which is fully overwritten on each refresh."""
        return Table(self.spark, f"{self.root}/views/{name}")

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a materialized view with ``df`` and return the stored rows."""
        view = self.view(name)
        view.replace(df)
        return view.read()

    def outbox(self, name: str) -> Outbox:
        """Return the event log that a stream publishes to."""
        return Outbox(self.spark, f"{self.root}/outboxes/{name}")

    def export(self, name: str) -> Versions:
        """Return the store for files exported from the warehouse, with one version per run."""
        return Versions(self.spark, f"{self.root}/exports/{name}")

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rejected rows with their ``reason``, skipping any already quarantined."""
        path = f"{self.root}/quarantine/{name}"
        KeyedTable(self.spark, path, rejected_df.columns).insert_absent(rejected_df)

    def quarantined(self, name: str) -> DataFrame:
        """Return the rows quarantined under this name."""
        return Table(self.spark, f"{self.root}/quarantine/{name}").read()
