"""Dashboard back-end queries for a single building, room or alert.

The named queries cover all rooms at once. These run the same plans on filtered inputs, so the id
predicate is pushed down to the Parquet scan. An unknown id returns an empty DataFrame.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import HOUR, as_utc
from roomtide.operators.latest import DEFAULT_PAGE_SIZE
from roomtide.plans import alerts, anomalies, calendar, predictions, readings, rollups
from roomtide.sources.inputs import read_table


class Dashboard:
    """Query a warehouse or a directory of input tables as of ``now`` (default: the current time)."""

    def __init__(
        self, spark: SparkSession, data_dir: str, now: datetime | None = None
    ) -> None:
        self.spark = spark
        self.folder = data_dir
        self._now = now

    @property
    def now(self) -> datetime:
        return as_utc(self._now or datetime.now(UTC))

    def buildings(self) -> DataFrame:
        """Return all buildings, ordered by name."""
        return self._rows("buildings").orderBy("name", "building_id")

    def building(self, building_id: str) -> DataFrame:
        """Look up a building by id."""
        return self._rows("buildings", building_id=building_id)

    def rooms(self, building_id: str | None = None) -> DataFrame:
        """Return all rooms, or those in one building, ordered by building, floor and name."""
        filters = {} if building_id is None else {"building_id": building_id}
        return self._rows("rooms", **filters).orderBy(
            "building_id", "floor", "name", "room_id"
        )

    def room(self, room_id: str) -> DataFrame:
        """Look up a room by id."""
        return self._rows("rooms", room_id=room_id)

    def room_status(self, room_id: str) -> DataFrame:
        """Return a room's status card."""
        return readings.build_status_cards(self.room(room_id), self._readings(room_id))

    def room_history(
        self, room_id: str, sensor_type: str = "occupancy", hours: float = 24
    ) -> DataFrame:
        """Return a room's recent readings for one sensor type, oldest first."""
        history_df = readings.get_sensor_history(
            self._readings(room_id), self.now, sensor_type, hours * HOUR
        )
        return history_df.orderBy("seq")

    def last_readings(self, room_id: str, count: int = 5) -> DataFrame:
        """Return a room's latest readings across all sensor types, newest first."""
        return readings.get_latest_n_per_room(self._readings(room_id), count).orderBy(
            "seq"
        )

    def readings_between(
        self,
        room_id: str,
        start: datetime,
        end: datetime,
        sensor_type: str | None = None,
    ) -> DataFrame:
        """Return a room's readings from ``start`` to ``end`` inclusive, oldest first."""
        readings_df = readings.readings_between(self._readings(room_id), start, end)
        if sensor_type is not None:
            readings_df = readings_df.filter(F.col("sensor_type") == sensor_type)
        return readings_df.select("ts", "sensor_type", *readings.VALUE_COLUMNS).orderBy(
            "ts", "sensor_type"
        )

    def occupancy_on(self, room_id: str, day: date) -> DataFrame:
        """Return a room's hourly occupancy for one UTC date."""
        start, end = (
            datetime.combine(day, time_of_day, UTC)
            for time_of_day in (time.min, time.max)
        )
        readings_df = readings.readings_between(self._readings(room_id), start, end)
        hourly_df = rollups.with_utilization(
            rollups.compute_hourly_occupancy(readings_df), self.room(room_id)
        )
        return hourly_df.orderBy("hour_start")

    def latest(self, sensor_type: str = "occupancy") -> DataFrame:
        """Return each room's latest reading for one sensor type."""
        return readings.get_latest_by_sensor(
            self._rows("sensor_readings", sensor_type=sensor_type)
        )

    def building_summary(self, building_id: str) -> DataFrame:
        """Summarize a building's last hour of readings by room and sensor type."""
        rooms = self._rows("rooms", building_id=building_id)
        return rollups.building_summary(self._rows("sensor_readings"), rooms, self.now)

    def recent_anomalies(self, hours: float = 1) -> DataFrame:
        """Return anomalous readings from the last ``hours`` hours, newest first."""
        return anomalies.get_recent_anomalies(
            self._rows("sensor_readings"), self.now, hours * HOUR
        )

    def open_alerts(self) -> DataFrame:
        """Return unresolved alerts, newest first."""
        return alerts.open_alerts(self._rows("alerts"), self.now)

    def newest_alerts(
        self, severity: str = "all", limit: int = DEFAULT_PAGE_SIZE
    ) -> DataFrame:
        """Return a page of alerts, newest first. ``severity`` is case-insensitive."""
        return alerts.get_latest_alerts_by_severity(
            self._rows("alerts"), [severity], limit
        ).orderBy("seq")

    def alert(self, alert_id: str) -> DataFrame:
        """Look up an alert by id. ``alert_id`` is case-insensitive."""
        return self._rows("alerts", alert_id=alert_id.lower())

    def newest_forecasts(
        self, prediction_type: str = "all", limit: int = DEFAULT_PAGE_SIZE
    ) -> DataFrame:
        """Return a page of valid forecasts, newest first."""
        page_df = predictions.get_latest_predictions_by_type(
            self._rows("ml_predictions"), self.now, [prediction_type], limit
        )
        return page_df.orderBy("seq")

    def current_forecast(self, room_id: str, prediction_type: str) -> DataFrame:
        """Return a room's latest valid ``energy`` or ``occupancy`` forecast."""
        predictions_df = self._rows(
            "ml_predictions", room_id=room_id, prediction_type=prediction_type
        )
        return predictions.current(predictions_df, self.now)

    def room_forecasts(self, room_id: str) -> DataFrame:
        """Return all valid forecasts for a room, newest first."""
        valid_df = predictions.filter_valid_predictions(
            self._rows("ml_predictions", room_id=room_id), self.now
        )
        return valid_df.orderBy(F.desc("ts"), "prediction_id")

    def current_term(self) -> DataFrame:
        """Return today's academic term and occupancy factor, or no rows between terms."""
        tables = self._rows("academic_terms"), self._rows("calendar_events")
        return calendar.build_academic_context(
            *tables, self.now.date(), self.now.date()
        )

    def occupancy_factor(self, day: date) -> DataFrame:
        """Return the planned occupancy factor for one date."""
        return calendar.compute_occupancy_factors(
            self._rows("calendar_events"), day, day
        )

    def open_holidays(self, room_type: str) -> DataFrame:
        """Return the holidays with planned occupancy for a room type, ordered by date."""
        shares_df = calendar.unpivot_holiday_shares(self._rows("public_holidays"))
        matches_room_type = F.col("share_type") == calendar.share_type(F.lit(room_type))
        return shares_df.filter(
            matches_room_type & (F.col("planned_share") > 0)
        ).orderBy("holiday_date")

    def _readings(self, room_id: str) -> DataFrame:
        return self._rows("sensor_readings", room_id=room_id)

    def _rows(self, table: str, **filters: str) -> DataFrame:
        df = read_table(self.spark, self.folder, table)
        for column, value in filters.items():
            df = df.filter(F.col(column) == value)
        return df
