"""Tests for warehouse write jobs, covering quarantined records and idempotent reruns."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomtide.ml.datasets import CANTEEN
from roomtide.plans.attendance import build_congestion_dataset
from roomtide.plans.quality import FOREIGN_KEYS, find_dangling_references
from roomtide.queries import learning
from roomtide.sources.catalog import TABLE_LAYOUTS
from roomtide.sources.folder import Folder
from roomtide.sources.inputs import read_tables, read_tables_by_name
from roomtide.streaming.sensors import WindowingConfig
from roomtide.warehouse import alerts, calendar, master_data, readings, views
from roomtide.warehouse.sql import execute_sql
from tests.compare import assert_same_rows
from tests.rows import (
    alert,
    time_at,
    building,
    event,
    make_df,
    reading,
    make_request,
    room,
    values,
)


@pytest.fixture
def store(spark, warehouse):
    def write_tables(**tables: list[dict]) -> None:
        for name, rows in tables.items():
            warehouse.table(name).replace(make_df(spark, name, rows))

    return write_tables


def match_table_commit(table: str):
    return lambda folder, *_: folder.root.endswith(f"warehouse/{table}")


def test_failed_load_leaves_no_partial_table_and_can_be_retried(
    spark, warehouse, crash
):
    rooms = [room(), room("r2", building_id="gone"), room("r3", room_type="Lab")]
    rows_by_table = {"buildings": [building()], "rooms": rooms}
    inputs = {
        name: make_df(spark, name, rows_by_table.get(name, []))
        for name in master_data.MASTER_TABLES
    }
    master_data.create_tables(warehouse)
    crash(Folder, "publish", match_table_commit("rooms"))
    with pytest.raises(OSError, match="simulated"):
        master_data.load(warehouse, inputs)
    assert warehouse.table("rooms").read().isEmpty()

    inputs["buildings"] = make_df(spark, "buildings", [building(name="renamed")])
    assert master_data.load(warehouse, inputs)[:2] == [
        ("buildings", 1, 0, 0, 1, 1),
        ("rooms", 3, 2, 1, 0, 1),
    ]
    assert values(warehouse.table("buildings").read(), "name") == ["b1"]
    assert values(warehouse.quarantined("rooms"), "room_id", "reason") == [
        ("r2", "unknown_building"),
        ("r3", "room_type"),
    ]


def test_room_is_registered_once_from_first_valid_message(spark, warehouse, store):
    store(rooms=[room()], buildings=[building(), building("b2")])
    messages = [
        event(1, time_at(seconds=1), room_id="new", building_id="gone", floor=1),
        event(1, time_at(seconds=2), room_id="new", floor="ground"),
        event(1, time_at(seconds=4), room_id="new", floor=4),
        event(
            1,
            time_at(seconds=3),
            room_id="new",
            building_id="b2",
            floor=3,
            timestamp_ms=10**18,
        ),
        event(1, floor=9),
    ]
    messages_df = make_df(spark, "broker_messages", messages)
    registered_df = master_data.register_reporting_rooms(warehouse, messages_df)
    assert values(registered_df, "name", "building_id", "floor", "capacity") == [
        ("new", "b2", 3, 30)
    ]
    assert master_data.register_reporting_rooms(warehouse, messages_df).isEmpty()
    assert values(warehouse.table("rooms").read(), "room_id", "floor") == [
        ("new", 3),
        ("r1", 0),
    ]


@pytest.mark.parametrize("failing", ["alerts", "rooms", "buildings"])
def test_interrupted_cascade_delete_creates_no_orphans(
    spark, warehouse, store, crash, failing
):
    def find_missing_parent_ids() -> list:
        tables = read_tables_by_name(
            spark, warehouse.root, ["buildings", *FOREIGN_KEYS]
        )
        return values(find_dangling_references(tables), "missing_id")

    master_data.create_tables(warehouse)
    store(
        buildings=[building(), building("b2")],
        rooms=[room(), room("r2", building_id="b2"), room("r3", building_id="gone")],
        alerts=[alert("a1"), alert("a2", room_id="r2")],
        ml_predictions=[{"prediction_id": "p1", "room_id": "r1"}],
    )
    requests = [
        make_request("delete.building", target) for target in ("b1", "b1", "gone", None)
    ]
    requests.append(make_request("delete.building", "b2", user_role="viewer"))
    requests_df = make_df(spark, "user_requests", requests)
    crash(Folder, "publish", match_table_commit(failing))
    with pytest.raises(OSError, match="simulated"):
        master_data.delete_buildings(warehouse, requests_df)
    assert find_missing_parent_ids() == ["gone"]

    deleted_df = master_data.delete_buildings(warehouse, requests_df)
    assert values(deleted_df, *deleted_df.columns) == [("b1", "b1", 1, 1, 1)]
    assert values(warehouse.table("buildings").read(), "building_id") == ["b2"]
    assert values(warehouse.table("rooms").read(), "room_id") == ["r2", "r3"]
    assert values(warehouse.table("alerts").read(), "alert_id") == ["a2"]
    assert warehouse.table("ml_predictions").read().isEmpty()


def test_calendar_load_quarantines_rejected_events_with_reason(spark, warehouse):
    def make_calendar_event(event_id: str, day: int = 5, **overrides) -> dict:
        dates = {"start_date": date(2026, 1, day), "end_date": date(2026, 1, 20)}
        return {"event_id": event_id, "event_name": "Fair", **dates, **overrides}

    def load(*events: dict) -> list:
        term = {
            "term_id": "t",
            "start_date": date(2026, 1, 5),
            "end_date": date(2026, 1, 30),
        }
        inputs = make_df(spark, "calendar_events", [*events]), make_df(
            spark, "academic_terms", [term]
        )
        return values(calendar.load_events(warehouse, *inputs), "event_id")

    events = [
        make_calendar_event("e1", occupancy_factor_min=2.0, occupancy_factor_max=1.0),
        make_calendar_event("e2"),
    ]
    events += [
        make_calendar_event("e3"),
        make_calendar_event("e4", day=21),
        make_calendar_event("e5", day=4),
    ]
    assert load(*events) == ["e2"]
    assert load(*events, make_calendar_event("e0")) == []
    assert values(warehouse.table("calendar_events").read(), "event_id") == ["e2"]
    assert dict(
        values(warehouse.quarantined("calendar_events"), "event_id", "reason")
    ) == {
        "e0": "double_entry",
        "e1": "event_factors",
        "e3": "double_entry",
        "e4": "event_dates",
        "e5": "no_term",
    }


def test_readings_backfill_is_idempotent(spark, warehouse, crash):
    table = warehouse.table("sensor_readings")
    partial_reading = reading(time_at(seconds=5))
    existing_df = make_df(
        spark,
        "sensor_readings",
        [partial_reading, partial_reading, reading(time_at(days=-3))],
    )
    table.replace(existing_df.withColumn("origin", F.lit("stored")))
    unaffected_parts = table.parts(["2026-03-09"])
    messages = [
        event(21),
        event(23),
        event(25, time_at(days=-1)),
        event(1, room_id="r9", building_id=None),
    ]
    windowed_df = WindowingConfig().readings(
        make_df(spark, "broker_messages", messages), make_df(spark, "rooms", [])
    )

    crash(Folder, "publish", match_table_commit("sensor_readings"))
    with pytest.raises(OSError, match="simulated"):
        readings.backfill(warehouse, windowed_df)
    assert values(table.read(), "origin") == ["stored"] * 3
    for _ in range(2):
        readings.backfill(warehouse, windowed_df)
        assert values(table.read(), "avg_value", "origin") == [
            (20, "stored"),
            (22, "replaced"),
            (25, "inserted"),
        ]
    assert table.parts(["2026-03-09"]) == unaffected_parts
    assert values(warehouse.quarantined("sensor_readings"), "room_id") == ["r9"]


def test_retention_drops_only_fully_expired_partitions(warehouse, store):
    store(
        sensor_readings=[
            reading(time_at(days=-90, hours=hours)) for hours in (-13, -11, 2400)
        ]
    )
    table = warehouse.table("sensor_readings")
    retained_parts = table.parts()[1:]
    assert readings.apply_retention(warehouse, time_at()) == ["2025-12-11"]
    assert readings.apply_retention(warehouse, time_at()) == []
    assert table.parts() == retained_parts
    assert readings.apply_retention(warehouse, time_at(hours=12)) == ["2025-12-12"]


def test_compaction_sorts_old_partitions_and_preserves_rows(spark, warehouse, crash):
    table = warehouse.table("sensor_readings")
    for second in (1, 2):
        rows = [
            reading(time_at(days=-8, seconds=second), room_id=room_id)
            for room_id in ("r2", "r1", "r1")
        ]
        table.append(
            make_df(spark, "sensor_readings", [*rows, reading(time_at(days=-7))])
        )
    original_rows = table.read().toArrow()
    recent_parts = table.parts(["2026-03-05"])

    crash(Folder, "publish")
    with pytest.raises(OSError, match="simulated"):
        readings.compact(warehouse, time_at())
    assert_same_rows(table.read(), original_rows)
    readings.compact(warehouse, time_at())
    assert_same_rows(table.read(), original_rows)
    assert table.parts(["2026-03-05"]) == recent_parts

    (part,) = table.parts(["2026-03-04"])
    (path,) = Path(warehouse.root, "sensor_readings", part.folder).glob("*.parquet")
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    row_order = [
        (row["room_id"], row["ts"].second) for row in parquet_file.read().to_pylist()
    ]
    assert row_order == [
        ("r1", 2),
        ("r1", 2),
        ("r1", 1),
        ("r1", 1),
        ("r2", 2),
        ("r2", 1),
    ]
    readings.compact(warehouse, time_at())
    assert table.parts(["2026-03-04"]) == [part]


def test_alert_backfill_inserts_once_and_quarantines_unknown_rooms(
    spark, warehouse, store
):
    store(alerts=[alert("a1", triggered_at=time_at())])
    anomalies = [
        reading(time_at()),
        reading(time_at(seconds=5)),
        reading(time_at(seconds=5)),
        reading(room_id="r9"),
    ]
    inputs = (
        make_df(
            spark,
            "sensor_readings",
            [{**row, "anomaly_flag": True} for row in anomalies],
        ),
        make_df(spark, "rooms", [room()]),
    )
    inserted_df = alerts.backfill_alerts(warehouse, *inputs)
    assert values(inserted_df, "triggered_at") == [time_at(seconds=5)]
    assert alerts.backfill_alerts(warehouse, *inputs).isEmpty()
    stored_ids = values(warehouse.table("alerts").read(), "alert_id")
    assert stored_ids == sorted(["a1", *values(inserted_df, "alert_id")])
    assert values(warehouse.quarantined("alerts"), "room_id", "reason") == [
        ("r9", "unknown_room")
    ]


def test_apply_resolutions_is_idempotent_for_alerts_and_quarantine(
    spark, warehouse, store
):
    store(alerts=[alert("a1"), alert("a2", resolved=None)])
    requests = [
        make_request(
            "resolve.alert", "a1", time_at(seconds=0), note="viewer", user_role="viewer"
        ),
        make_request("resolve.alert", "a1", time_at(seconds=2), note="second"),
        make_request("resolve.alert", "A1", time_at(seconds=1), note="first"),
        make_request("resolve.alert", "a2", note="no state"),
    ]
    for _ in range(2):
        updated_df = alerts.apply_resolutions(
            warehouse, make_df(spark, "user_requests", requests * 2)
        )
        assert values(
            updated_df, "alert_id", "resolved", "resolved_at", "resolution_note"
        ) == [
            ("a1", True, time_at(seconds=1), "first"),
            ("a2", None, None, None),
        ]
        assert values(warehouse.quarantined("alert_resolutions"), "note", "reason") == [
            ("no state", "not_found_or_already_resolved"),
            ("second", "not_found_or_already_resolved"),
            ("viewer", "not_admin"),
        ]


def test_view_refresh_drops_hours_outside_lookback_window(spark, warehouse):
    anomalies = [reading(time_at(hours=hours), anomaly_flag=True) for hours in (-23, 0)]
    readings_df = make_df(spark, "sensor_readings", anomalies)
    assert (
        views.refresh_view(
            warehouse, "hourly_anomalies", readings_df, time_at()
        ).count()
        == 2
    )
    views.refresh_view(warehouse, "hourly_anomalies", readings_df, time_at(hours=1))
    assert values(warehouse.view("hourly_anomalies").read(), "hour_start") == [
        time_at()
    ]


def test_event_and_rejection_counts_reconcile_with_device_messages(
    spark, warehouse, awkward
):
    events_df = views.store_device_messages(
        warehouse, *read_tables(spark, awkward, "broker_messages")
    )
    rejection_counts = dict(
        values(warehouse.view("device_refusals").read(), "refusal", "count")
    )
    assert set(rejection_counts) == {"device_error", "missing_field"}
    decoded_df = warehouse.view("device_messages").read()
    assert events_df.count() + sum(rejection_counts.values()) == decoded_df.count()


def test_congestion_exports_are_split_by_room_type_and_usable_for_training(
    spark, warehouse, awkward
):
    table_names = [
        "sensor_readings",
        "rooms",
        "public_holidays",
        "calendar_events",
        "academic_terms",
    ]
    dataset_df = views.export_congestion(
        warehouse, build_congestion_dataset(*read_tables(spark, awkward, *table_names))
    )
    export_dir = warehouse.export("congestion").newest().path
    for room_type in ("canteen", "library"):
        exported_df = spark.read.csv(f"{export_dir}/{room_type}.csv", header=True)
        assert exported_df.columns == dataset_df.columns
        expected_df = dataset_df.filter(F.col("room_type") == room_type)
        string_columns = ["room_id", "active_events"]
        assert values(exported_df, *string_columns) == values(
            expected_df, *string_columns
        )
    holdout_df = learning.canteen_model(
        spark, export_dir, replace(CANTEEN, trees=2, depth=2)
    )
    assert (
        set()
        < set(values(holdout_df, "row_id", "actual"))
        < set(values(dataset_df, "row_id", "avg_value"))
    )


def test_only_partitions_with_matching_rows_are_rewritten(spark, warehouse, store):
    def submit_request(job, request_type: str, target: str) -> None:
        job(
            warehouse,
            make_df(spark, "user_requests", [make_request(request_type, target)]),
        )

    def snapshot_parts() -> set:
        return {
            (name, *part)
            for name in TABLE_LAYOUTS
            for part in warehouse.table(name).parts()
        }

    def get_rewritten_partitions(snapshot: set) -> set:
        return {(name, day) for name, _, day, _ in snapshot - snapshot_parts()}

    old_ts = time_at(weeks=-4)
    store(
        buildings=[building(), building("b2")],
        rooms=[room(), room("r2", building_id="b2")],
        alerts=[
            alert("a1", triggered_at=time_at()),
            alert("a2", room_id="r2", triggered_at=old_ts),
            alert("a3"),
        ],
        ml_predictions=[
            {"room_id": "r1", "ts": old_ts},
            {"room_id": "r2", "ts": time_at()},
        ],
    )
    parts_before = snapshot_parts()
    submit_request(alerts.apply_resolutions, "resolve.alert", "unknown")
    submit_request(master_data.delete_buildings, "delete.building", "unknown")
    assert get_rewritten_partitions(parts_before) == set()
    submit_request(alerts.apply_resolutions, "resolve.alert", "a1")
    assert get_rewritten_partitions(parts_before) == {("alerts", "2026-03-12")}

    parts_before = snapshot_parts()
    submit_request(master_data.delete_buildings, "delete.building", "b2")
    assert get_rewritten_partitions(parts_before) == {
        ("alerts", "2026-02-12"),
        ("ml_predictions", "2026-03-12"),
        ("rooms", None),
        ("buildings", None),
    }
    stored_alerts = values(warehouse.table("alerts").read(), "alert_id", "resolved")
    assert stored_alerts == [("a1", True), ("a3", False)]


def test_sql_views_are_live_and_materialized_views_require_refresh(
    spark, warehouse, store
):
    def query_occupancy() -> list:
        statement = """
            SELECT avg_value, occupancy_count, (SELECT count(*) FROM sensor_readings) AS readings
            FROM v_current_room_status JOIN mv_latest_occupancy USING (room_id)"""
        return values(
            execute_sql(warehouse, statement),
            "avg_value",
            "occupancy_count",
            "readings",
        )

    first, second = (
        reading(time_at(seconds=n), sensor_type="occupancy", avg_value=n)
        for n in (5, 10)
    )
    store(buildings=[building()], rooms=[room()], sensor_readings=[first])
    table = warehouse.table("sensor_readings")
    views.refresh_view(warehouse, "latest_occupancy", table.read(), time_at())
    assert query_occupancy() == [(5, 5, 1)]
    table.append(make_df(spark, "sensor_readings", [second]))
    assert query_occupancy() == [(10, 5, 2)]
    views.refresh_view(warehouse, "latest_occupancy", table.read(), time_at())
    assert query_occupancy() == [(10, 10, 2)]
