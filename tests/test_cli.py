"""End-to-end tests that run the CLI commands in sequence, as a deployment would."""

from __future__ import annotations

from pathlib import Path

import pytest

from roomtide.cli import main
from roomtide.ml.datasets import CANTEEN, ENERGY
from roomtide.ml.training import Workspace
from roomtide.queries import get_named_queries
from roomtide.queries.definitions import load_sql_definitions
from roomtide.sources.csv_files import read_csv
from roomtide.sources.versions import Versions
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    add_input_file,
    alert,
    time_at,
    building,
    event,
    make_heartbeat,
    reading,
    make_request,
    room,
    values,
)

NOW_ARGS = ["--now", time_at().isoformat()]
LIMITS_TOML = """
[[limit]]
sensor_type = "energy"
side = "above"
threshold = 500
anomaly_type = "ENERGY_SPIKE"
"""


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_builds_and_maintains_warehouse_end_to_end(spark, tmp_path, warehouse, capsys):
    data_dir = tmp_path / "data"
    events = [
        event(600, time_at(seconds=second), sensor_type="energy")
        for second in (-50, -20)
    ]
    events.append(event(20, room_id="new", floor=2, sensor_type="occupancy"))
    tables = {
        "buildings": [building()],
        "rooms": [room()],
        "academic_terms": [],
        "public_holidays": [],
        "calendar_events": [],
        "alerts": [alert("a1")],
        "sensor_readings": [
            reading(time_at(days=-100)),
            reading(time_at(days=-10)),
            reading(time_at(days=-10)),
        ],
        "user_requests": [
            make_request("subscribe.building", "b1"),
            make_request("resolve.alert", "a1"),
        ],
        "broker_messages": [*events, make_heartbeat("n", time_at(hours=-1))],
    }
    for name, rows in tables.items():
        add_input_file(data_dir, name, rows)
    (tmp_path / "limits.toml").write_text(LIMITS_TOML)
    warehouse_args = ["--warehouse", warehouse.root]
    path_args = ["--data", data_dir, *warehouse_args]
    stream_args = [*path_args, "--checkpoint", tmp_path / "checkpoint", "--once"]
    window_args = ["--window", 60, "--limits", tmp_path / "limits.toml"]

    run("load", *path_args)
    for name in ("sensor_readings", "alerts"):
        run("import-table", name, *path_args)
    run("sensor-stream", *stream_args, *window_args, "--tolerance", 600)
    run("relay", *stream_args)
    run("monitor-ingest", *stream_args)
    run("hourly-readings", *stream_args[2:])
    run("hourly-occupancy", *stream_args)
    run("consolidate", *warehouse_args)
    run("node-offline", *stream_args, *NOW_ARGS)
    run("backfill-readings", *path_args, *window_args)
    for command in (
        "load-calendar",
        "register-rooms",
        "resolve-alerts",
        "backfill-alerts",
    ):
        run(command, *path_args)
    run("publish-forecasts", *path_args, *NOW_ARGS)
    run("deduplicate", *warehouse_args)
    for command in ("retention", "compact", "refresh-views"):
        run(command, *warehouse_args, *NOW_ARGS)
    run(
        "query",
        "current_room_status",
        "--data",
        warehouse.root,
        "--output",
        tmp_path / "status",
    )

    status_df = spark.read.parquet(str(tmp_path / "status"))
    assert values(status_df, "room_id", "anomaly_type") == [
        ("new", None),
        ("r1", "ENERGY_SPIKE"),
    ]
    assert values(warehouse.table("sensor_readings").read(), "ts", "sample_count") == [
        (time_at(days=-10), 1),
        (time_at(), 2),
        (time_at(minutes=1), 1),
    ]
    assert values(warehouse.table("alerts").read(), "severity", "resolved") == [
        ("CRITICAL", False),
        ("INFO", True),
    ]
    assert values(warehouse.outbox("deliveries").read(), "session_id", "avg_value") == [
        ("s1", 600)
    ]
    assert values(warehouse.outbox("node_offline").read(), "node_id") == ["n"]
    assert sum(values(warehouse.table("ingest_counters").read(), "accepted")) == 3
    assert values(warehouse.view("daily_room_energy").read(), "energy_total") == [600]
    assert (
        values(warehouse.table("ml_predictions").read(), "prediction_type")
        == ["energy"] * 2
    )
    assert values(warehouse.table("room_hourly_occupancy").read(), "occupancy_avg") == [
        20
    ]
    run("sql", "SELECT max(value_avg) + 0.25 FROM hourly_readings", *warehouse_args)
    assert "600.25" in capsys.readouterr().out
    run("unused-folders", "sensor_readings", *warehouse_args)
    assert "day=2025-12-02" in capsys.readouterr().out


def test_staged_training_retains_previous_model_versions(spark, awkward, tmp_path):
    params_path = tmp_path / "small.toml"
    params_path.write_text("test_share = 0.5\n[energy]\ntrees = 2\ndepth = 2\n")
    train_args = [
        "--workspace",
        tmp_path,
        "--datasets",
        "energy",
        "--parameters",
        params_path,
    ]
    run("train", "--data", awkward, *train_args, "--stages", "features")
    for stage in ("models", "models", "reports"):
        run("train", "--data", tmp_path / "no exports", *train_args, "--stages", stage)

    workspace = Workspace(spark, str(tmp_path))
    _, latest_version = Versions(spark, str(tmp_path / "models" / "energy")).all()
    saved_model = workspace.saved_model(ENERGY)
    assert (saved_model.version, saved_model.model.stages[-1].getNumTrees) == (
        latest_version.name,
        2,
    )
    insights = dict(values(workspace.insights(), "metric", "value"))
    assert {"MAE (kWh)", "Mean Actual (kWh)", "Mean Predicted (kWh)"} < set(insights)
    assert 70 < insights["Test Set Size"] < 130


def test_train_csv_accepts_custom_schema(spark, tmp_path):
    lines = ["remark,people,timestamp,max,open.doors,is_weekend,building_id"]
    lines += [
        f'"a,\nb",{n % 24},2026-01-05 {n % 24:02d}:00,9,{n % 2 or "NA"},False,7'
        for n in range(200)
    ]
    (tmp_path / "own.csv").write_text("\n".join(lines))
    (tmp_path / "small.toml").write_text("trees = 2\ndepth = 4\n")
    train_args = ["--workspace", tmp_path, "--parameters", tmp_path / "small.toml"]
    run(
        "train-csv",
        "canteen",
        "--csv",
        tmp_path / "own.csv",
        "--target",
        "people",
        *train_args,
    )

    workspace = Workspace(spark, str(tmp_path))
    features_df = workspace.features(CANTEEN).rows
    assert {"open_doors", "is_weekend", "building_id"} < set(features_df.columns)
    assert not {"remark", "max", "room_id"} & set(features_df.columns)
    assert values(features_df.filter("hour = people"), "row_id") == list(range(1, 201))
    assert workspace.scores(CANTEEN).first().r2 > 0.9


def test_profile_writes_data_for_each_chart(spark, awkward, tmp_path, capsys):
    run("profile", "--data", awkward, "--report", tmp_path)
    report_dir = Path(capsys.readouterr().out.strip())
    query_by_table = {
        "overview": "dataset_profile_run",
        "summary": "target_summary_stats",
        "histogram": "target_histogram",
        "box_stats": "target_box_stats",
        "hourly_means": "target_hourly_pattern",
        "weekday_means": "target_weekday_pattern",
        "monthly_means": "target_monthly_trend",
        "hour_by_weekday": "target_hour_day_matrix",
        "correlations": "correlation_matrix",
        "top_correlated": "top_correlated_features",
        "weekend_histograms": "weekend_histograms",
    }
    for table, query in query_by_table.items():
        expected = run_sql(awkward, load_sql_definitions()[query])
        schema = spark.createDataFrame(expected).schema
        assert_same_rows(read_csv(spark, str(report_dir / table), schema), expected)


def test_failed_job_returns_exit_code_1(spark, tmp_path, caplog):
    assert (
        main(["load", "--data", str(tmp_path), "--warehouse", str(tmp_path / "store")])
        == 1
    )
    assert "load failed" in caplog.text


def test_invalid_arguments_are_rejected_before_job_starts():
    with pytest.raises(SystemExit):
        main(["retention", "--warehouse", "anywhere", "--keep-days", "0"])


def test_list_queries_prints_every_query_with_description(capsys):
    run("list-queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())
    assert "None" not in descriptions.values()
