"""Tests for batch plans on small inputs, with expected results computed by hand rather than SQL."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from roomtide.plans import alerts, attendance, calendar, readings, rollups, sessions
from tests.rows import (
    alert,
    time_at,
    building,
    make_df,
    reading,
    make_request,
    room,
    values,
)


@pytest.fixture
def table(spark):
    return lambda name, *rows: make_df(spark, name, list(rows))


def test_current_status_uses_latest_version_of_latest_window(table):
    readings_df = table(
        "sensor_readings",
        reading(time_at(seconds=-5), avg_value=1.0, created_at=time_at(hours=1)),
        reading(time_at(), avg_value=2.0),
        reading(
            time_at(), avg_value=35.0, anomaly_flag=True, created_at=time_at(seconds=3)
        ),
        reading(room_id="unregistered"),
    )
    rooms_df = table("rooms", room(), room("silent", building_id="gone"))
    status_df = readings.current_status(
        rooms_df, table("buildings", building(name="Main")), readings_df
    )
    assert values(status_df, "room_id", "building_name", "avg_value", "status") == [
        ("r1", "Main", 35, "CRITICAL"),
        ("silent", None, None, "OK"),
    ]


def test_hourly_rollup_is_unweighted_and_aligned_to_the_hour(table):
    readings_df = table(
        "sensor_readings",
        reading(time_at(seconds=-1), avg_value=5.0, anomaly_flag=True),
        reading(time_at(), avg_value=10.0, sample_count=99),
        reading(time_at(minutes=59), avg_value=20.0),
        reading(time_at(minutes=30), avg_value=None),
    )
    columns = ["hour_start", "value_avg", "sample_count", "anomalies_detected"]
    assert values(rollups.hourly(readings_df), *columns) == [
        (time_at(hours=-1), 5, 1, 1),
        (time_at(), 15, 3, 0),
    ]


def test_daily_energy_deduplicates_rewritten_windows(table):
    energy_reading = partial(reading, sensor_type="energy")
    readings_df = table(
        "sensor_readings",
        energy_reading(time_at(), avg_value=9.0),
        energy_reading(time_at(), avg_value=4.0, created_at=time_at(seconds=5)),
        energy_reading(time_at(hours=-12), avg_value=1.0),
        energy_reading(time_at(hours=12), avg_value=7.0),
    )
    assert values(
        rollups.compute_daily_energy(readings_df),
        "reading_date",
        "energy_total",
        "window_count",
    ) == [
        (date(2026, 3, 12), 5, 2),
        (date(2026, 3, 13), 7, 1),
    ]


def test_coverage_gaps_are_full_hours_without_readings_from_declared_sensors(table):
    rooms_df = table(
        "rooms", room(sensors=["temperature", None, "temperature"]), room("bare")
    )
    readings_df = table(
        "sensor_readings", reading(time_at(hours=-2)), reading(time_at(minutes=10))
    )
    gaps_df = rollups.find_coverage_gaps(
        rooms_df, readings_df, time_at(minutes=30), hours=3
    )
    assert values(gaps_df, "room_id", "hour_start") == [
        ("r1", time_at(hours=-3)),
        ("r1", time_at(hours=-1)),
    ]


def test_resolution_times_exclude_alerts_with_invalid_timestamps(table):
    resolved_alerts = [
        alert(
            f"a{minutes}",
            resolved=True,
            triggered_at=time_at(),
            resolved_at=time_at(minutes=minutes),
        )
        for minutes in (-5, 1, 2, 4, 13)
    ]
    alerts_df = table(
        "alerts", *resolved_alerts, alert("open"), alert("stateless", resolved=None)
    )
    resolution_df = alerts.compute_resolution_times(alerts_df, table("rooms", room()))
    columns = [
        "alert_count",
        "open_count",
        "timed_count",
        "mean_minutes",
        "median_minutes",
    ]
    assert values(resolution_df, *columns) == [(7, 1, 4, 5, 3)]


def test_admins_are_counted_from_connect_until_disconnect_or_role_change(table):
    requests_df = table(
        "user_requests",
        make_request("connect", ts=time_at(minutes=1)),
        make_request("connect", ts=time_at(minutes=2)),
        make_request("connect", ts=time_at(minutes=4), user_role="viewer"),
        make_request("connect", ts=time_at(minutes=2), session_id="s2"),
        make_request("disconnect", ts=time_at(minutes=3), session_id="s2"),
        make_request("connect", ts=time_at(minutes=3), session_id="s2"),
        make_request("disconnect", ts=time_at(minutes=5), session_id="s2"),
    )
    timestamps_df = table(
        "ts timestamp", *[{"ts": time_at(minutes=n)} for n in range(6)]
    )
    spans_df = sessions.admin_connections(requests_df)
    counts = values(
        sessions.with_connected_count(timestamps_df, spans_df, "ts", "admins"),
        "ts",
        "admins",
    )
    assert [admins for _, admins in counts] == [0, 1, 2, 2, 1, 0]


def test_congestion_dataset_assigns_first_matching_activity_type(table):
    def make_march_range(start_day: int, end_day: int) -> dict:
        return {
            "start_date": date(2026, 3, start_day),
            "end_date": date(2026, 3, end_day),
        }

    open_ended_term = {**make_march_range(9, 9), "end_date": date(9999, 12, 31)}
    exams = {
        "event_type": "exam_period",
        "venue_ids": ["b1"],
        **make_march_range(10, 11),
    }
    fair = {
        "event_category": "fair",
        "venue_ids": ["r1", "b1"],
        **make_march_range(11, 31),
    }
    days = [time_at(days=day - 12) for day in (8, 9, 10, 11, 14)]
    congestion_df = attendance.build_congestion_dataset(
        table(
            "sensor_readings", *[reading(day, sensor_type="occupancy") for day in days]
        ),
        table("rooms", room(room_type="canteen")),
        table(
            "public_holidays",
            {"holiday_date": date(2026, 3, 10), "name": "Founders' Day"},
        ),
        table("calendar_events", exams, fair),
        table("academic_terms", open_ended_term, make_march_range(9, 9)),
    )
    assert values(
        congestion_df, "row_id", "activity_type", "is_exam_period", "active_events"
    ) == [
        (1, "vacation", 0, None),
        (2, "teaching", 0, None),
        (3, "holiday", 1, None),
        (4, "exam", 1, "fair"),
        (5, "weekend", 0, "fair"),
    ]
    active_terms_df = calendar.get_active_terms(
        table("academic_terms", open_ended_term), *make_march_range(8, 9).values()
    )
    assert values(active_terms_df, "calendar_date") == [date(2026, 3, 9)]
