"""Test the named queries against their SQL definitions on the sample and edge-case datasets."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roomtide.operators.latest import top_n_per_key
from roomtide.queries import (
    alerts,
    ingest,
    live,
    get_named_queries,
    predictions,
    readings,
)
from roomtide.queries.definitions import load_shared_subquery, load_sql_definitions
from roomtide.schemas import READING_KEY
from tests.compare import assert_same_rows, run_sql
from tests.rows import records

QUERIES = get_named_queries()
SQL_DEFINITIONS = load_sql_definitions()


def run_shared_definition(folder: str, name: str):
    return run_sql(folder, load_shared_subquery(name))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future for each selected query, keyed by query name.

    Queries run concurrently because a single query leaves most cores idle.
    """
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_equals_its_definition"
    )

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_equals_its_definition(results, folder, name):
    expected = run_sql(folder, SQL_DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_listings_are_sorted_newest_first(spark, folder):
    timestamps = [
        row["ts"] for row in records(readings.recent_anomalies(spark, folder))
    ]
    assert timestamps == sorted(timestamps, reverse=True)

    timestamps = [
        row["triggered_at"] for row in records(alerts.active_alerts(spark, folder))
    ]
    sorted_non_null = sorted(filter(None, timestamps), reverse=True)
    assert (
        timestamps
        == [None] * (len(timestamps) - len(sorted_non_null)) + sorted_non_null
    )


@pytest.mark.parametrize(
    "query", [alerts.newest_alerts, predictions.newest_valid_predictions]
)
def test_page_size_above_200_is_rejected(spark, sample, query):
    assert query(spark, sample, limit=200).filter("seq = 200").count() > 0
    with pytest.raises(ValueError, match="200"):
        query(spark, sample, limit=201)


def test_partial_windows_converge_to_final_windows(spark, sample):
    partial_df = ingest.live_partial_windows(spark, sample)
    final_df = top_n_per_key(partial_df, READING_KEY, [F.desc("batch")]).drop(
        "batch", "seq"
    )
    assert_same_rows(final_df, run_sql(sample, SQL_DEFINITIONS["sensor_stream_job"]))
    assert partial_df.count() > final_df.count()


def test_timeout_notifications_include_room_and_go_to_connected_admins(spark, folder):
    notifications = live.node_offline_notify(spark, folder).toArrow()
    assert_same_rows(
        notifications.drop_columns("payload"),
        run_shared_definition(folder, "notified_timeouts"),
    )
    for row in notifications.to_pylist():
        assert json.loads(row["payload"]) == {
            "nodeId": row["node_id"],
            "reason": "heartbeat_timeout",
            "lastSeen": row["detected_at"].isoformat(timespec="milliseconds")[:-6]
            + "Z",
        }


def test_every_anomalous_window_has_one_alert(spark, folder):
    alerts_df = ingest.anomaly_alert_stream(spark, folder)
    assert_same_rows(
        alerts_df.drop("alert_id"), run_shared_definition(folder, "anomalous_windows")
    )
    assert alerts_df.select("alert_id").distinct().count() == alerts_df.count()


def test_backfill_inserts_only_missing_alerts(spark, folder):
    inserted_df = alerts.alert_backfill(spark, folder)
    assert_same_rows(
        inserted_df.drop("alert_id"), run_shared_definition(folder, "missing_alerts")
    )
    assert inserted_df.select("alert_id").distinct().count() == inserted_df.count()


def test_room_updates_round_trip_through_json(spark, folder):
    events = live.room_update_events(spark, folder).toArrow()
    assert_same_rows(
        events.drop_columns("payload"),
        run_shared_definition(folder, "room_update_fields"),
    )
    for row in events.to_pylist():
        payload = json.loads(row.pop("payload"))
        for name in ("window_start", "window_end"):
            payload[name] = payload[name] and datetime.fromisoformat(payload[name])
        assert payload == row


def test_compaction_report_matches_stored_partitions(spark, folder):
    report = readings.readings_compaction(spark, folder).toArrow()
    assert_same_rows(
        report.drop_columns("file_count"), run_shared_definition(folder, "stored_days")
    )
    assert set(report["file_count"].to_pylist()) <= {1, 2}


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    means_by_group = {
        (row["building_id"], row["sensor_type"]): row["means"]
        for row in run_shared_definition(folder, "sorted_means").to_pylist()
    }
    estimates = records(readings.sensor_quantiles_approx(spark, folder))
    assert len(estimates) == len(means_by_group)
    for row in estimates:
        means = means_by_group[row["building_id"], row["sensor_type"]]
        assert row["value_count"] == len(means)
        for name, probability in [("p01", 0.01), ("p50", 0.5), ("p99", 0.99)]:
            ranks = [rank for rank, mean in enumerate(means, 1) if mean == row[name]]
            assert (
                min(abs(r - probability * len(means)) for r in ranks)
                <= 0.005 * len(means) + 1
            )


def test_active_sensor_estimates_are_within_five_percent(spark, folder):
    estimates = ingest.active_sensors_approx(spark, folder).orderBy(
        "sensor_type", "period_start"
    )
    exact_counts = run_shared_definition(folder, "exact_active_sensors").to_pylist()
    for estimate, exact in zip(records(estimates), exact_counts, strict=True):
        for name in ("sensor_count", "room_count"):
            assert estimate.pop(name) == pytest.approx(exact.pop(name), rel=0.05)
        assert estimate == exact
