"""Test streaming jobs across multiple micro-batches, including stops, crashes and restarts."""

from __future__ import annotations

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from roomtide.functions.clock import MINUTE, SECOND
from roomtide.plans import messages, nodes, rollups
from roomtide.plans.alerts import open_alerts
from roomtide.plans.room_state import explode_sensor_states
from roomtide.plans.windows import READING_COLUMNS, get_active_alerts
from roomtide.queries.definitions import load_shared_subquery, load_sql_definitions
from roomtide.session import configured
from roomtide.sources.catalog import TABLE_LAYOUTS, Warehouse
from roomtide.sources.inputs import read_table, read_table_stream
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.outbox import Outbox
from roomtide.streaming import sensors
from roomtide.streaming.hourly import start_readings_rollup, start_hourly_occupancy
from roomtide.streaming.lateness import LATENESS_TOLERANCE, get_rejected_events
from roomtide.streaming.nodes import watch_nodes
from roomtide.streaming.register import start_room_registration
from roomtide.streaming.relay import start_relay
from roomtide.streaming.runner import (
    StreamSchedule,
    start_outbox_sink,
    start_table_sink,
    await_queries,
)
from roomtide.streaming.spans import Subscriptions
from roomtide.streaming.totals import start_totals_sink
from roomtide.warehouse.alerts import apply_resolutions
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    add_input_file,
    time_at,
    building,
    event,
    make_df,
    make_heartbeat,
    make_request,
    room,
    values,
)

SQL_DEFINITIONS = load_sql_definitions()


def stream_one_file_per_batch(spark, folder, table: str = "broker_messages"):
    return read_table_stream(spark, str(folder), table, files_per_batch=1)


def window_on_time_readings(spark, stream):
    return sensors.WindowingConfig(tolerance=LATENESS_TOLERANCE).readings(
        stream, make_df(spark, "rooms", [])
    )


@pytest.fixture
def run_job(spark, tmp_path, warehouse, schedule):
    """Return a function that appends batches to the broker log and runs the job to completion."""

    def run(sinks, *batches: list[dict], job_schedule: StreamSchedule = schedule):
        for batch in batches:
            add_input_file(tmp_path, "broker_messages", batch)
        inputs = stream_one_file_per_batch(spark, tmp_path), lambda: make_df(
            spark, "rooms", [room()]
        )
        await_queries(
            query := sensors.start_sensor_job(*inputs, warehouse, job_schedule, sinks)
        )
        return query

    return run


def match_second_batch_with_column(column: str):
    return lambda sink, df, batch: column in df.columns and batch.number == 1


def crash_and_resume(start_query) -> None:
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_queries(start_query())
    await_queries(start_query())


def delete_last_commit(schedule, name: str) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    last_commit = max(Path(schedule.checkpoint, name, "commits").glob("[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def test_sensor_job_recovers_from_crash_between_sinks(
    spark, awkward, warehouse, schedule, crash
):
    inputs = stream_one_file_per_batch(spark, awkward), partial(
        read_table, spark, awkward, "rooms"
    )
    crash(KeyedTable, "upsert", match_second_batch_with_column("fields"))
    crash_and_resume(lambda: sensors.start_sensor_job(*inputs, warehouse, schedule))

    readings_df = warehouse.table("sensor_readings").read().select(*READING_COLUMNS)
    assert_same_rows(
        readings_df, run_sql(awkward, SQL_DEFINITIONS["sensor_stream_job"])
    )
    states_df = explode_sensor_states(warehouse.table("room_state").read())
    assert_same_rows(states_df, run_sql(awkward, SQL_DEFINITIONS["room_state_stream"]))

    raised, withdrawn = (
        values(warehouse.outbox(name).read(), "alert_id", "batch")
        for name in ("alerts", "alert_withdrawals")
    )
    active_ids = [
        alert_id
        for alert_id, batch in dict(raised).items()
        if batch > dict(withdrawn).get(alert_id, -1)
    ]
    assert active_ids == values(get_active_alerts(readings_df), "alert_id")
    updates = values(warehouse.outbox("room_updates").read(), "payload")
    assert len(updates) == len(set(updates)) >= readings_df.count()
    assert len(raised) == sum(json.loads(update)["anomaly_flag"] for update in updates)


def test_alert_is_raised_once_and_withdrawn_by_late_events(warehouse, run_job):
    run_job(sensors.ALERT_SINKS, *[[event(value)] for value in (40, 41, 0, 99)])
    raised = values(warehouse.outbox("alerts").read(), "batch", "alert_id", "payload")
    assert [batch for batch, *_ in raised] == [0, 3]
    common_fields = {
        "alert_id": raised[-1][1],
        "room_id": "r1",
        "building_id": "b1",
        "sensor_type": "temperature",
        "timestamp": "2026-03-12T12:00:05.000000+00:00",
    }
    assert json.loads(raised[0][2]) == common_fields | {
        "anomaly_type": "TEMP_HIGH",
        "severity": "CRITICAL",
        "message": "Anomaly detected for temperature in r1",
    }
    ((batch, payload),) = values(
        warehouse.outbox("alert_withdrawals").read(), "batch", "payload"
    )
    assert batch == 2
    assert json.loads(payload) == common_fields | {
        "message": "Back within limits: temperature in r1"
    }


def test_live_alert_is_listed_and_resolved_by_published_id(
    spark, tmp_path, warehouse, run_job
):
    sinks = [
        *sensors.ALERT_SINKS,
        sensors.alerts_table_sink(lambda: make_df(spark, "rooms", [room()])),
    ]
    first_batch = [event(40, time_at(minutes=-n)) for n in (1, 2, 3)] + [
        event(40, room_id="unregistered")
    ]
    run_job(
        sinks,
        first_batch,
        [event(10, time_at(minutes=-2)), event(-40, time_at(minutes=-3))],
    )
    table = warehouse.table("alerts")
    listed_alerts = values(
        open_alerts(table.read(), time_at()), "anomaly_type", "duration_minutes"
    )
    assert listed_alerts == [("TEMP_HIGH", 0), ("TEMP_LOW", 2)]
    assert values(warehouse.quarantined("alerts"), "room_id") == ["unregistered"]

    (published_id,) = values(
        warehouse.outbox("alerts").read().filter("batch = 1"), "alert_id"
    )
    apply_resolutions(
        warehouse,
        make_df(spark, "user_requests", [make_request("resolve.alert", published_id)]),
    )
    run_job(sinks, job_schedule=StreamSchedule(str(tmp_path / "replay")))
    assert values(table.read(), "anomaly_type", "resolved") == [
        ("TEMP_HIGH", False),
        ("TEMP_LOW", True),
    ]


@pytest.mark.parametrize("encoding", ["TIMESTAMP_MICROS", "INT96"])
def test_sensor_job_handles_extreme_timestamps_and_values(
    spark, warehouse, run_job, encoding
):
    timestamps_ms = [-9 * 10**15, -(10**14), -1, 0, 1773316800 * 10**6, 9 * 10**15]
    first_batch = [
        event(99, timestamp_ms=millis) for millis in [*timestamps_ms, 2**63 // 1000]
    ]
    with configured(spark, {"spark.sql.parquet.outputTimestampType": encoding}):
        run_job(
            sensors.ALL_SINKS,
            first_batch,
            [event(1e308, timestamp_ms=ms) for ms in timestamps_ms] * 2,
        )
    readings_df = warehouse.table("sensor_readings").read()
    starts_df = readings_df.selectExpr(
        "unix_millis(window_start) AS millis", "sample_count"
    )
    assert values(starts_df, *starts_df.columns) == [
        (millis // 5000 * 5000, 3) for millis in timestamps_ms
    ]
    assert warehouse.outbox("alerts").read().count() == 2 * len(timestamps_ms)


def test_partial_windows_accumulate_across_replayed_batch(warehouse, schedule, run_job):
    run_job(sensors.PARTIAL_WINDOW_SINKS, [event(10, building_id=None)], [event(20)])
    delete_last_commit(schedule, "sensor_job")
    run_job(sensors.PARTIAL_WINDOW_SINKS, [event(60, building_id=None)])
    partial_windows = values(
        warehouse.outbox("partial_windows").read(), "batch", "building_id", "avg_value"
    )
    assert partial_windows == [(0, "b1", 10), (1, "b1", 15), (2, "b1", 30)]


def test_late_events_are_aggregated_without_state_store_during_consolidation(
    spark, warehouse, run_job
):
    batches = [
        [event(20, time_at(days=day)), event(22, time_at(days=day - 1))]
        for day in (-1, 0, 1)
    ]
    batches.append([event(27, time_at(days=-1), received_at=time_at(days=1))])
    maintenance_warehouse = Warehouse(spark, warehouse.root)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job, [sensors.stored_readings], *batches)
        while not wait([future], timeout=0.2).done:
            for name in TABLE_LAYOUTS:
                maintenance_warehouse.table(name).consolidate()
    assert not any(
        progress.stateOperators for progress in future.result().recentProgress
    )
    assert "rows" in {
        part.kind for part in maintenance_warehouse.table("window_totals").parts()
    }
    actual = values(
        maintenance_warehouse.table("sensor_readings").read(),
        "ts",
        "avg_value",
        "sample_count",
    )
    assert [row[1:] for row in actual] == [(22, 1), (23, 3), (21, 2), (20, 1)]


def test_room_registered_mid_stream_is_joined_from_next_batch(
    spark, tmp_path, warehouse, schedule
):
    rooms_table = warehouse.table("rooms")
    rooms_table.replace(make_df(spark, "rooms", []))
    add_input_file(tmp_path, "broker_messages", [event(1, building_id=None)])
    live_schedule = replace(schedule, every=SECOND)
    sinks = [sensors.stored_readings]
    query = sensors.start_sensor_job(
        stream_one_file_per_batch(spark, tmp_path),
        rooms_table.read,
        warehouse,
        live_schedule,
        sinks,
    )
    query.processAllAvailable()
    rooms_table.append(make_df(spark, "rooms", [room()]))
    add_input_file(
        tmp_path, "broker_messages", [event(2, time_at(minutes=1), building_id=None)]
    )
    query.processAllAvailable()
    query.stop()
    readings_df = warehouse.table("sensor_readings").read()
    assert values(readings_df, "avg_value", "building_id") == [(1, None), (2, "b1")]


def test_new_room_is_registered_once_after_crash(
    spark, tmp_path, warehouse, schedule, crash
):
    warehouse.table("rooms").replace(make_df(spark, "rooms", [room()]))
    warehouse.table("buildings").replace(make_df(spark, "buildings", [building()]))
    no_building_event = partial(event, room_id="new", building_id=None)
    add_input_file(
        tmp_path,
        "broker_messages",
        [event(1), no_building_event(2, time_at(seconds=-1))],
    )
    add_input_file(
        tmp_path,
        "broker_messages",
        [event(3, room_id="new", floor=1), no_building_event(4)],
    )
    add_input_file(
        tmp_path,
        "broker_messages",
        [no_building_event(5), no_building_event(6, time_at(seconds=1))],
    )
    crash(Outbox, "publish", match_second_batch_with_column("room_source"))
    crash_and_resume(
        lambda: start_room_registration(
            stream_one_file_per_batch(spark, tmp_path), warehouse, schedule
        )
    )
    enriched_events = values(
        warehouse.outbox("placed_events").read(),
        "raw_value",
        "room_source",
        "building_id",
    )
    assert [source for _, source, _ in enriched_events] == [
        "initial",
        *["unknown"] * 4,
        "added",
    ]
    assert [building_id for *_, building_id in enriched_events] == [
        "b1",
        None,
        "b1",
        None,
        None,
        "b1",
    ]
    assert values(warehouse.table("rooms").read(), "room_id") == ["new", "r1"]


def test_hourly_rollup_reflects_corrected_readings(spark, warehouse, schedule, run_job):
    def ingest_and_roll_up(batch: list[dict]) -> list:
        run_job([sensors.stored_readings], batch)
        await_queries(
            start_readings_rollup(
                "hourly_readings", rollups.hourly, warehouse, schedule
            )
        )
        columns = ["hour_start", "value_avg", "sample_count", "anomalies_detected"]
        return values(warehouse.table("hourly_readings").read(), *columns)

    first_batch = [
        event(40, time_at(seconds=-1)),
        event(20, time_at(minutes=59)),
        event(18, time_at(seconds=-6)),
    ]
    assert ingest_and_roll_up(first_batch) == [
        (time_at(hours=-1), 18, 1, 0),
        (time_at(), 30, 2, 1),
    ]
    delete_last_commit(schedule, "hourly_readings_follower")
    late_event = event(10, time_at(seconds=-2), received_at=time_at(days=2))
    assert ingest_and_roll_up([late_event]) == [
        (time_at(hours=-1), 18, 1, 0),
        (time_at(), 22.5, 2, 0),
    ]
    with pytest.raises(ValueError, match="follow"):
        read_table_stream(spark, warehouse.root, "sensor_readings")


def test_rows_behind_watermark_fail_the_job(spark, tmp_path, warehouse, schedule):
    for hours in (1, 2, 0):
        add_input_file(tmp_path, "broker_messages", [event(1, time_at(hours=hours))])
    readings_df = window_on_time_readings(
        spark, stream_one_file_per_batch(spark, tmp_path)
    )
    with pytest.raises(RuntimeError, match="out of order"):
        await_queries(
            start_table_sink("sensor_readings", readings_df, warehouse, schedule)
        )


def test_watermarked_windows_bound_state_without_data_loss(
    spark, tmp_path, warehouse, schedule
):
    delayed_event = event(2, time_at(minutes=-10), received_at=time_at())
    for batch in [
        [
            event(1, time_at(minutes=10), received_at=time_at()),
            event(9, time_at(hours=2), received_at=time_at()),
        ],
        [event(9, time_at(minutes=-10, milliseconds=-1), received_at=time_at())],
        [delayed_event, delayed_event],
        [
            {**delayed_event, "topic": "sensor.processed"},
            event(4, time_at(minutes=-10), received_at=time_at()),
        ],
        [event(1, time_at(minutes=10), received_at=time_at(minutes=20))],
        [event(5, time_at(hours=1))],
    ]:
        add_input_file(tmp_path, "broker_messages", batch)
    stream = stream_one_file_per_batch(spark, tmp_path)
    readings_df = window_on_time_readings(spark, stream)
    query = start_table_sink("sensor_readings", readings_df, warehouse, schedule)
    await_queries(
        query,
        start_outbox_sink("late", get_rejected_events(stream), warehouse, schedule),
    )

    stored_df = warehouse.table("sensor_readings").read()
    assert values(stored_df, "window_start", "avg_value", "sample_count") == [
        (time_at(minutes=-10), 3, 2),
        (time_at(minutes=10), 1, 1),
        (time_at(hours=1), 5, 1),
    ]
    assert values(warehouse.outbox("late").read(), "reason") == ["ahead", "late"]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_node_timeouts_across_batches_and_restarts(
    spark, tmp_path, warehouse, schedule
):
    def detect_timeouts(now=None) -> list:
        watch_nodes(
            stream_one_file_per_batch(spark, tmp_path), warehouse, schedule, now
        )
        return values(warehouse.outbox("node_offline").events(), "node_id", "last_seen")

    def add_heartbeats(*heartbeats: dict) -> None:
        add_input_file(tmp_path, "broker_messages", list(heartbeats))

    start = time_at(minutes=-60)
    add_heartbeats(
        *[
            make_heartbeat(node, start, room_id=node)
            for node in ("dead", "on time", "slow", None)
        ]
    )
    add_heartbeats(make_heartbeat("other", time_at(minutes=-45)))
    assert detect_timeouts() == []

    just_after_timeout = time_at(minutes=-45, microseconds=1)
    add_heartbeats(
        make_heartbeat("on time", time_at(minutes=-45)),
        make_heartbeat("slow", just_after_timeout),
    )
    add_heartbeats(
        make_heartbeat("due", time_at(minutes=-15)),
        make_heartbeat("alive", time_at(minutes=-15, microseconds=1)),
    )
    expected = [
        ("dead", start),
        ("due", time_at(minutes=-15)),
        ("on time", time_at(minutes=-45)),
        ("other", time_at(minutes=-45)),
        ("slow", start),
        ("slow", just_after_timeout),
    ]
    assert detect_timeouts(now=time_at()) == expected
    delete_last_commit(schedule, "node_offline")
    assert detect_timeouts(now=time_at()) == expected
    batch_df = nodes.detect_offline_events(
        read_table(spark, str(tmp_path), "broker_messages"), time_at()
    )
    published_df = warehouse.outbox("node_offline").events()
    assert_same_rows(published_df.select(batch_df.columns), batch_df)
    assert values(published_df, "room_id") == [
        None,
        None,
        "dead",
        "on time",
        "slow",
        "slow",
    ]


def test_total_outage_is_detected_on_live_stream(spark, tmp_path, warehouse, schedule):
    add_input_file(
        tmp_path,
        "broker_messages",
        [make_heartbeat("last", datetime.now(UTC) - 20 * MINUTE)],
    )
    live_schedule = replace(schedule, every=SECOND)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            watch_nodes,
            stream_one_file_per_batch(spark, tmp_path),
            warehouse,
            live_schedule,
        )
        deadline = time.monotonic() + 120
        while not any(Path(warehouse.root).glob("outboxes/*/stream=*/batch=*")):
            if wait([future], timeout=0.2).done or time.monotonic() > deadline:
                break
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert values(warehouse.outbox("node_offline").events(), "node_id") == ["last"]


def test_relay_delivers_exactly_once_after_crash(
    spark, awkward, warehouse, schedule, crash
):
    subscriptions = Subscriptions(partial(read_table, spark, awkward), warehouse)
    stream = stream_one_file_per_batch(spark, awkward, "sensor_readings")
    crash(Outbox, "publish", match_second_batch_with_column("updates_handled"))
    crash_and_resume(lambda: start_relay(stream, subscriptions, warehouse, schedule))

    deliveries_df = warehouse.outbox("deliveries").events()
    assert_same_rows(
        deliveries_df, run_sql(awkward, SQL_DEFINITIONS["live_update_relay"])
    )
    expected_count = (
        read_table(spark, awkward, "sensor_readings")
        .filter("created_at IS NOT NULL")
        .count()
    )
    assert (
        sum(values(warehouse.outbox("relay_progress").read(), "updates_handled"))
        == expected_count
    )


def test_new_requests_and_rooms_recompute_only_affected_sessions(
    spark, tmp_path, warehouse
):
    def get_recomputed_sessions() -> set:
        version = warehouse.table("followings").listing().version
        return set(
            values(
                warehouse.table("followings").written_in(version, version), "session_id"
            )
        )

    add_input_file(tmp_path, "rooms", [room()])
    room_request = make_request("subscribe.room", "r9", session_id="s2")
    add_input_file(
        tmp_path,
        "user_requests",
        [make_request("subscribe.building", "b1"), room_request],
    )
    subscriptions = Subscriptions(partial(read_table, spark, str(tmp_path)), warehouse)
    assert subscriptions.spans().inputFiles() == subscriptions.spans().inputFiles()

    add_input_file(
        tmp_path,
        "user_requests",
        [make_request("disconnect", ts=time_at(seconds=9), session_id="s2")],
    )
    assert values(subscriptions.spans(), "room_id", "until") == [
        ("r1", None),
        ("r9", time_at(seconds=9)),
    ]
    assert get_recomputed_sessions() == {"s2"}
    add_input_file(tmp_path, "rooms", [room("r2")])
    assert values(subscriptions.spans(), "room_id") == ["r1", "r2", "r9"]
    assert get_recomputed_sessions() == {"s1"}


def test_hourly_occupancy_does_not_double_count_after_crash(
    spark, awkward, warehouse, schedule, crash
):
    stream = stream_one_file_per_batch(spark, awkward, "sensor_readings")
    read_rooms = partial(read_table, spark, awkward, "rooms")
    crash(KeyedTable, "upsert", match_second_batch_with_column("utilization"))
    crash_and_resume(
        lambda: start_hourly_occupancy(stream, read_rooms, warehouse, schedule)
    )
    expected = run_sql(awkward, SQL_DEFINITIONS["room_hourly_occupancy_stream"])
    actual = warehouse.table("room_hourly_occupancy").read()
    assert_same_rows(actual.select(expected.column_names), expected)


def test_monitoring_streams_are_independent_of_batch_boundaries(
    spark, awkward, warehouse, schedule
):
    stream = stream_one_file_per_batch(spark, awkward)

    def run_streams() -> None:
        await_queries(
            start_outbox_sink(
                "dead_letters", messages.dead_letters(stream), warehouse, schedule
            ),
            start_totals_sink(
                "ingest_counters",
                messages.summarize_ingest_counts(stream),
                warehouse,
                schedule,
            ),
            start_totals_sink(
                "active_sensors", messages.active_sensors(stream), warehouse, schedule
            ),
            start_totals_sink(
                "node_reports",
                nodes.summarize_latest_reports(stream),
                warehouse,
                schedule,
            ),
        )

    run_streams()
    for name in ("dead_letters", "ingest_counters", "node_reports"):
        delete_last_commit(schedule, name)
    run_streams()
    results = {
        "sensor_dead_letters": warehouse.outbox("dead_letters").events(),
        "ingest_counters": warehouse.table("ingest_counters")
        .read()
        .drop("day", "stream"),
        "node_status_upsert": nodes.compute_node_status(
            warehouse.table("node_reports").read(), time_at()
        ),
    }
    for name, df in results.items():
        assert_same_rows(df, run_sql(awkward, SQL_DEFINITIONS[name]))
    exact_counts = run_sql(awkward, load_shared_subquery("exact_active_sensors"))
    assert_same_rows(
        warehouse.table("active_sensors").read().select(exact_counts.column_names),
        exact_counts,
    )


def test_active_term_is_logged_but_optional(spark, awkward, tmp_path, caplog):
    def log_term(folder, day: date):
        return sensors.log_active_term(
            lambda: read_table(spark, folder, "academic_terms"), day
        )

    with caplog.at_level(logging.INFO, "roomtide"):
        assert log_term(awkward, date(2026, 3, 12)) == "Term 2"
        assert log_term(awkward, date(1999, 1, 1)) is None
        assert log_term(str(tmp_path), date(2026, 3, 12)) is None
    for text in ("Term 2", "no academic term", "could not read"):
        assert text in caplog.text
