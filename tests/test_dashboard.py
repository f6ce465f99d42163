"""Tests that dashboard lookups match the corresponding rows of the queries over all rooms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roomtide.dashboard import Dashboard
from roomtide.queries.definitions import load_sql_definitions
from tests.compare import assert_same_rows, run_sql
from tests.rows import add_input_file, time_at, reading, records

TODAY = time_at().date()
HALL = "room_id = 'hall'"
HALL_TODAY_FILTER = f"{HALL} AND hour_start >= '2026-03-12T00:00:00Z'"


@pytest.fixture(scope="module")
def dashboard(spark, awkward) -> Dashboard:
    return Dashboard(spark, awkward, time_at())


def column(df, name: str) -> list:
    return [row[name] for row in records(df)]


@pytest.mark.parametrize(
    ("question", "arguments", "query", "condition"),
    [
        ("room_status", ["hall"], "room_status_rollup", HALL),
        ("room_history", ["hall"], "room_history", HALL),
        ("last_readings", ["hall"], "last_five_readings", HALL),
        (
            "occupancy_on",
            ["hall", TODAY],
            "room_hourly_occupancy_stream",
            HALL_TODAY_FILTER,
        ),
        ("latest", ["energy"], "latest_reading_by_sensor", "sensor_type = 'energy'"),
        ("building_summary", ["b2"], "building_sensor_summary", "building_id = 'b2'"),
        ("recent_anomalies", [], "recent_anomalies", "true"),
        ("open_alerts", [], "active_alerts", "true"),
        (
            "newest_alerts",
            ["info", 3],
            "newest_alerts",
            "severity_filter = 'info' AND seq <= 3",
        ),
        ("newest_forecasts", [], "newest_valid_predictions", "type_filter = 'all'"),
        ("current_term", [], "academic_term_by_date", f"calendar_date = '{TODAY}'"),
        (
            "occupancy_factor",
            [TODAY],
            "occupancy_factor_by_date",
            f"calendar_date = '{TODAY}'",
        ),
    ],
)
def test_dashboard_result_matches_filtered_query(
    spark, dashboard, question, arguments, query, condition
):
    unfiltered_df = spark.createDataFrame(
        run_sql(dashboard.folder, load_sql_definitions()[query])
    )
    actual = getattr(dashboard, question)(*arguments).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, unfiltered_df.filter(condition))


def test_lookups_and_listings(dashboard):
    assert column(dashboard.building("b2"), "building_id") == ["b2"]
    assert column(dashboard.alert("A7"), "alert_id") == ["a7"]
    assert dashboard.room("HALL").isEmpty()
    assert sorted(column(dashboard.rooms("b2"), "room_id")) == ["café", "lab 1"]
    for df, sort_col in [
        (dashboard.buildings(), "name"),
        (dashboard.rooms(), "building_id"),
    ]:
        assert column(df, sort_col) == sorted(column(df, sort_col))
    assert set(column(dashboard.open_holidays("restroom"), "share_type")) == {"other"}


def test_current_forecast_is_first_row_of_room_forecasts(dashboard):
    energy_df = dashboard.room_forecasts("hall").filter(
        F.col("prediction_type") == "energy"
    )
    assert (
        records(dashboard.current_forecast("hall", "energy")) == records(energy_df)[:1]
    )


def test_readings_between_includes_both_bounds(spark, tmp_path):
    readings = [reading(time_at(seconds=n)) for n in (3, 2, 1, 0)]
    add_input_file(
        tmp_path,
        "sensor_readings",
        [*readings, reading(time_at(seconds=1), sensor_type="door")],
    )
    dashboard = Dashboard(spark, str(tmp_path))
    time_range = (time_at(seconds=1), time_at(seconds=2))
    assert column(
        dashboard.readings_between("r1", *time_range, "temperature"), "ts"
    ) == [*time_range]
    assert dashboard.readings_between("r1", *time_range).count() == 3
