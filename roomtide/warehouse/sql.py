"""Register the warehouse's tables and views as temporary views for Spark SQL queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from roomtide.plans.alerts import open_alerts
from roomtide.plans.readings import current_status
from roomtide.plans.rollups import hourly
from roomtide.sources.catalog import TABLE_LAYOUTS, Warehouse

# Materialized views, keyed by SQL name. They change only when they are refreshed.
MATERIALIZED_VIEWS = {
    "mv_latest_occupancy": "latest_occupancy",
    "mv_recent_anomalies": "hourly_anomalies",
}

ROOM_OVERVIEW_SQL = """
    SELECT room_id, building_name, status, last_reading_ts,
           coalesce(open_alerts, 0) AS open_alerts,
           longest_open_minutes,
           coalesce(reading_count, 0) AS reading_count,
           coalesce(anomalous_sensor_hours, 0) AS anomalous_sensor_hours,
           occupancy_count,
           coalesce(recent_anomaly_count, 0) AS recent_anomaly_count
    FROM v_current_room_status
    LEFT JOIN (
        SELECT room_id, count(*) AS open_alerts, max(duration_minutes) AS longest_open_minutes
        FROM v_active_alerts GROUP BY room_id
    ) USING (room_id)
    LEFT JOIN (
        SELECT room_id, sum(sample_count) AS reading_count,
               sum(anomalies_detected) AS anomalous_sensor_hours
        FROM v_hourly_readings GROUP BY room_id
    ) USING (room_id)
    LEFT JOIN (SELECT room_id, occupancy_count FROM mv_latest_occupancy) USING (room_id)
    LEFT JOIN (
        SELECT room_id, sum(anomaly_count) AS recent_anomaly_count
        FROM mv_recent_anomalies GROUP BY room_id
    ) USING (room_id)
"""


def register_views(warehouse: Warehouse, now: datetime | None = None) -> list[str]:
    """Register temp views for the current table snapshots and each view whose tables exist.

    Returns the registered names. Alert durations are computed as of ``now``, which defaults to
    the current time.
    """
    as_of = now or datetime.now(UTC)
    tables = {name: warehouse.table(name) for name in TABLE_LAYOUTS}
    tables |= {name: warehouse.view(view) for name, view in MATERIALIZED_VIEWS.items()}
    dataframes = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    live_views = {
        "v_current_room_status": (
            current_status,
            "rooms",
            "buildings",
            "sensor_readings",
        ),
        "v_active_alerts": (lambda alerts: open_alerts(alerts, as_of), "alerts"),
        "v_hourly_readings": (hourly, "sensor_readings"),
    }
    for name, (build_view, *source_tables) in live_views.items():
        if dataframes.keys() >= set(source_tables):
            dataframes[name] = build_view(
                *[dataframes[table] for table in source_tables]
            )
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)
    return list(dataframes)


def execute_sql(
    warehouse: Warehouse, statement: str, now: datetime | None = None
) -> DataFrame:
    """Run a SQL statement against the latest snapshot of the warehouse."""
    register_views(warehouse, now)
    return warehouse.spark.sql(statement)
