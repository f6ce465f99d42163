"""Tests for features, the train/test split, training, saved models and room forecasts."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from random import Random
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from roomtide.ml import scoring
from roomtide.ml.datasets import (
    CANTEEN,
    DATASETS,
    read_dataset,
    apply_dataset_overrides,
    write_csv_export,
)
from roomtide.ml.features import UNSEEN_CODE, build_feature_table, is_held_out
from roomtide.ml.model import error_curve, fit, held_out_predictions
from roomtide.ml.room_forecasts import forecast_rooms
from roomtide.ml.scoring import score, start_scoring
from roomtide.ml.training import Workspace
from roomtide.plans.predictions import compute_error_metrics
from roomtide.queries import learning, predictions
from roomtide.session import run_in_parallel
from roomtide.sources.inputs import read_table, read_tables, read_table_stream
from roomtide.streaming.runner import await_queries
from tests.compare import assert_same_rows
from tests.rows import add_input_file, time_at, make_df, reading, records, room, values

# The synthetic canteen data below follows a pattern simple enough for a few trees to learn.
SMALL_MODEL_CONFIG = replace(CANTEEN, trees=6, depth=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def canteens(tmp_path_factory) -> str:
    """Write data for two canteens with weekday lunchtime peaks, plus a few edge-case rows."""
    rng, rows = Random(4), []
    for row_id in range(1500):
        ts = time_at(minutes=-30 * row_id)
        capacity = rng.choice([40, 200])
        base_occupancy = capacity * (
            0.9 if 11 <= ts.hour <= 14 and ts.weekday() < 5 else 0.1
        )
        row = {
            "row_id": row_id,
            "dataset": "canteen",
            "ts": ts,
            "room_id": f"r{capacity}",
        }
        occupancy = base_occupancy + rng.random()
        rows.append(
            {**row, "capacity": capacity, "avg_value": occupancy, "sum_avg": occupancy}
        )
    edge_cases = [{}, {"avg_value": math.nan, "room_id": "NA"}, {**rows[0]}]
    rows += [
        {**row, "row_id": -n, "dataset": "canteen"}
        for n, row in enumerate(edge_cases, 1)
    ]
    data_dir = tmp_path_factory.mktemp("canteens")
    add_input_file(data_dir, "congestion_raw", rows[:700])
    add_input_file(
        data_dir,
        "congestion_raw",
        [*rows[700:], {"row_id": 9999, "dataset": "library"}],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def trained(spark, canteens, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("workspace")))
    workspace.run(canteens, [SMALL_MODEL_CONFIG])
    return workspace


def test_parameters_override_defaults():
    assert [
        (d.trees, d.depth, d.learning_rate, d.seed, d.test_share) for d in DATASETS
    ] == [
        (300, 8, 0.05, 42, 0.2),
        (200, 6, 0.08, 42, 0.2),
        (200, 6, 0.08, 42, 0.2),
    ]
    overridden = apply_dataset_overrides(
        {"test_share": 0.3, "energy": {"trees": 7, "test_share": 0.5}}
    )
    assert [(d.trees, d.test_share) for d in overridden] == [
        (7, 0.5),
        (200, 0.3),
        (200, 0.3),
    ]
    with pytest.raises(TypeError, match="tres"):
        apply_dataset_overrides({"tres": 7})


def test_holdout_split_is_uniform_and_depends_only_on_seed(spark, sample):
    split_df = learning.holdout_split(spark, sample)
    for dataset in DATASETS:
        df = read_dataset(spark, sample, dataset)
        assignments = values(
            df.join(split_df, ["dataset", "row_id"]), "row_id", "ts", "subset"
        )
        assert len(assignments) == df.count()
        months = {ts.strftime("%Y-%m") for _, ts, _ in assignments if ts}
        groups = [
            assignments,
            assignments[: len(assignments) // 2],
            assignments[len(assignments) // 2 :],
        ]
        groups += [
            [row for row in assignments if str(row[1]).startswith(month)]
            for month in months
        ]
        for group in groups:
            holdout_count = Counter(subset for *_, subset in group)["test"]
            assert abs(holdout_count - len(group) / 5) <= 2 * math.sqrt(len(group))

        test_ids = [row_id for row_id, _, subset in assignments if subset == "test"]
        assert (
            values(df.repartition(7).filter(is_held_out(dataset)), "row_id") == test_ids
        )
        assert (
            values(df.filter(is_held_out(replace(dataset, seed=1))), "row_id")
            != test_ids
        )


def test_csv_export_matches_parquet_dataset(spark, awkward, tmp_path):
    for dataset in DATASETS:
        write_csv_export(
            read_table(spark, awkward, dataset.table), str(tmp_path), dataset
        )
        csv_df = read_dataset(spark, str(tmp_path), dataset)
        assert_same_rows(csv_df, read_dataset(spark, awkward, dataset))


def test_insight_metrics_match_saved_predictions(trained):
    holdout_rows = values(
        trained.predictions(SMALL_MODEL_CONFIG), "actual", "predicted", "error"
    )
    actual, predicted, errors = zip(*holdout_rows, strict=True)
    assert errors == tuple(p - a for a, p in zip(actual, predicted, strict=True))
    expected = {
        "R² Score": 1 - fmean(error**2 for error in errors) / pvariance(actual),
        "MAE (occupancy)": fmean(map(abs, errors)),
        "Mean Actual": fmean(actual),
        "Mean Predicted": fmean(predicted),
        "Test Set Size": len(holdout_rows),
    }
    assert dict(values(trained.insights(), "metric", "value")) == pytest.approx(
        expected, abs=5e-5
    )
    assert expected["R² Score"] > 0.9


def r2_score(pairs: list[tuple[float, float]]) -> float:
    return 1 - fmean((a - b) ** 2 for a, b in pairs) / pvariance(
        [actual for actual, _ in pairs]
    )


def test_models_meet_quality_thresholds_on_sample_data(spark, sample, request):
    """Train with eight trees, or with the default number when ``--full-size`` is set."""
    datasets = apply_dataset_overrides(
        {} if request.config.getoption("--full-size") else {"trees": 8}
    )
    energy, canteen, library = datasets
    report_df, importances_df, scores_df, curve_df, *holdout_dfs = run_in_parallel(
        spark,
        lambda: learning.forecast_training_run(spark, sample, datasets),
        lambda: learning.feature_importance(spark, sample, datasets),
        lambda: learning.saved_model_scoring(spark, sample, canteen),
        lambda: learning.boosting_error_curve(spark, sample, library),
        lambda: learning.energy_model(spark, sample, energy),
        lambda: learning.library_model(spark, sample, library),
    )
    assert report_df.count() == 15
    r2_by_model = dict(
        values(report_df.filter("metric = 'R² Score'"), "model", "value")
    )
    assert (
        set(r2_by_model) == {dataset.title for dataset in DATASETS}
        and min(r2_by_model.values()) >= 0.75
    )
    assert all(
        r2_score(values(df, "actual", "predicted")) >= 0.75 for df in holdout_dfs
    )

    for dataset in datasets:
        ranked = values(
            importances_df.filter(F.col("dataset") == dataset.name),
            "seq",
            "feature",
            "importance",
        )
        importances = {feature: importance for _, feature, importance in ranked}
        assert (
            len(importances) == 15
            and importances["hour"] > 0
            and 0.75 <= sum(importances.values()) <= 1 + 1e-9
        )
        assert {"hour", "is_night", "is_morning_peak", "is_afternoon_peak"} & set(
            list(importances)[:5]
        )

    canteen_df = read_dataset(spark, sample, canteen).fillna(0)
    scored_rows = values(
        canteen_df.join(scores_df, "row_id"), canteen.target, "predicted"
    )
    assert len(scored_rows) == canteen_df.count() and r2_score(scored_rows) >= 0.75

    (_, *initial_rmse), *_, (_, *final_rmse) = values(curve_df, *curve_df.columns)
    target_stddev = (
        pvariance(
            values(read_dataset(spark, sample, library).fillna(0), library.target)
        )
        ** 0.5
    )
    assert final_rmse[0] < initial_rmse[0] and final_rmse[1] < min(
        initial_rmse[1], target_stddev / 2
    )


def test_named_queries_train_deterministically(spark, canteens, trained):
    holdout_df, importances_df, scores_df, curve_df = run_in_parallel(
        spark,
        lambda: learning.canteen_model(spark, canteens, SMALL_MODEL_CONFIG),
        lambda: learning.feature_importance(spark, canteens, [SMALL_MODEL_CONFIG]),
        lambda: learning.saved_model_scoring(spark, canteens, SMALL_MODEL_CONFIG),
        lambda: learning.boosting_error_curve(spark, canteens, SMALL_MODEL_CONFIG),
    )
    assert_same_rows(holdout_df, trained.predictions(SMALL_MODEL_CONFIG))
    assert_same_rows(importances_df, trained.importances([SMALL_MODEL_CONFIG]))
    assert set(values(holdout_df, "row_id", "predicted")) < set(
        values(scores_df, "row_id", "predicted")
    )
    assert records(curve_df)[-1]["test_rmse"] == pytest.approx(
        trained.scores(SMALL_MODEL_CONFIG).first().rmse
    )


def test_importances_rank_predictive_features_first(trained):
    ranked = values(
        trained.importances([SMALL_MODEL_CONFIG]), "seq", "feature", "importance"
    )
    ranks, features, importances = zip(*ranked, strict=True)
    assert ranks == tuple(range(1, 16))
    assert {"hour", "capacity", "day_of_week"} <= set(features[:5])
    assert not {"row_id", SMALL_MODEL_CONFIG.target, *SMALL_MODEL_CONFIG.leaking} & set(
        features
    )
    assert ranked == sorted(ranked, key=lambda row: (-row[2], row[1]))
    assert sum(importances) == pytest.approx(1)


def test_holdout_targets_and_row_order_do_not_affect_model(trained):
    features_df = trained.features(SMALL_MODEL_CONFIG).rows
    corrupted_target = F.when(is_held_out(SMALL_MODEL_CONFIG), 1e6).otherwise(
        F.col(SMALL_MODEL_CONFIG.target)
    )
    model = fit(
        features_df.withColumn(SMALL_MODEL_CONFIG.target, corrupted_target).repartition(
            5
        ),
        SMALL_MODEL_CONFIG,
    )
    predictions_df = held_out_predictions(
        model, features_df, SMALL_MODEL_CONFIG
    ).select("row_id", "predicted")
    assert_same_rows(
        predictions_df,
        trained.predictions(SMALL_MODEL_CONFIG).select("row_id", "predicted"),
    )


def test_fit_raises_on_empty_input(trained):
    with pytest.raises(ValueError, match="no rows"):
        fit(
            trained.features(SMALL_MODEL_CONFIG).rows.filter("false"),
            SMALL_MODEL_CONFIG,
        )


def test_error_curve_decreases_and_ends_at_model_rmse(trained):
    curve_df = error_curve(
        trained.saved_model(SMALL_MODEL_CONFIG).model,
        trained.features(SMALL_MODEL_CONFIG).rows,
        SMALL_MODEL_CONFIG,
    )
    iterations, train_rmse, test_rmse = zip(
        *values(curve_df, *curve_df.columns), strict=True
    )
    assert iterations == tuple(range(1, SMALL_MODEL_CONFIG.trees + 1))
    assert all(current <= previous for previous, current in pairwise(train_rmse))
    assert (
        test_rmse[0]
        > test_rmse[-1]
        == pytest.approx(trained.scores(SMALL_MODEL_CONFIG).first().rmse)
    )


def test_stream_scoring_with_loaded_model_matches_batch_predictions(
    spark, canteens, trained, warehouse, schedule
):
    saved_model = trained.saved_model(SMALL_MODEL_CONFIG)
    stream_df = read_table_stream(spark, canteens, "congestion_raw", files_per_batch=1)
    await_queries(
        start_scoring(stream_df, SMALL_MODEL_CONFIG, saved_model, warehouse, schedule)
    )
    scores_df = warehouse.outbox("canteen_scores").events()
    assert values(scores_df, "model_version") == [saved_model.version] * 1503
    batch_predictions = values(
        trained.predictions(SMALL_MODEL_CONFIG), "row_id", "predicted"
    )
    assert set(batch_predictions) <= set(values(scores_df, "row_id", "predicted"))


def test_scoring_does_not_cache_target_leakage_columns(
    spark, canteens, trained, warehouse, schedule, monkeypatch
):
    monkeypatch.setattr(scoring, "start", lambda name, df, write, schedule: df.columns)
    stream_df = read_table_stream(spark, canteens, "congestion_raw")
    cached_columns = start_scoring(
        stream_df,
        SMALL_MODEL_CONFIG,
        trained.saved_model(SMALL_MODEL_CONFIG),
        warehouse,
        schedule,
    )
    assert set(stream_df.columns) - set(cached_columns) == set(
        SMALL_MODEL_CONFIG.leaking
    )


def test_scoring_handles_unseen_categories(spark, trained):
    saved_model = trained.saved_model(SMALL_MODEL_CONFIG)
    row = {
        "row_id": 1,
        "dataset": "canteen",
        "ts": time_at(),
        "room_id": "opened yesterday",
    }
    df = make_df(spark, "congestion_raw", [row])
    assert values(
        build_feature_table(df, SMALL_MODEL_CONFIG, saved_model.codes), "room_id"
    ) == [UNSEEN_CODE]
    assert math.isfinite(score(df, SMALL_MODEL_CONFIG, saved_model).first().predicted)


def test_room_forecasts_learn_daily_seasonality_and_level_shift(spark):
    capacities = {f"r{capacity}": capacity for capacity in (10, 30, 60, 120, 250, 500)}

    def simulate_occupancy(room_id: str, hours_ago: int) -> float:
        hourly_factor = math.exp(math.cos(hours_ago * math.pi / 12) - 1)
        return (
            capacities[room_id] * hourly_factor * (1.0 if hours_ago < 24 * 7 else 0.4)
        )

    history = [
        reading(
            time_at(hours=-n),
            room_id=room_id,
            sensor_type="occupancy",
            avg_value=simulate_occupancy(room_id, n),
        )
        for room_id in capacities
        for n in range(24 * 21)
    ]
    readings_df = make_df(spark, "sensor_readings", history)
    rooms_df = make_df(
        spark,
        "rooms",
        [room(room_id, capacity=capacity) for room_id, capacity in capacities.items()],
    )
    assert (
        compute_error_metrics(
            forecast_rooms(readings_df, rooms_df, time_at(hours=-6)), readings_df
        )
        .first()
        .r2
        > 0.95
    )


def test_room_forecasts_beat_mean_baseline_on_unseen_readings(spark, sample):
    readings_df, rooms_df = read_tables(spark, sample, "sensor_readings", "rooms")
    forecasts_df = forecast_rooms(readings_df, rooms_df, time_at(hours=-6))
    room_means_df = (
        readings_df.filter(F.col("ts") <= time_at(hours=-6))
        .groupBy("room_id", F.col("sensor_type").alias("prediction_type"))
        .agg(F.avg("avg_value").alias("mean"))
    )
    baseline_df = forecasts_df.join(
        room_means_df, ["room_id", "prediction_type"], "left"
    ).withColumn("predicted_value", F.coalesce("mean", "predicted_value"))
    metrics, baseline_metrics = (
        {
            row["prediction_type"]: row
            for row in records(compute_error_metrics(df, readings_df))
        }
        for df in (forecasts_df, baseline_df)
    )
    for prediction_type in ("energy", "occupancy"):
        assert metrics[prediction_type]["scored_count"] > 30
        assert (
            metrics[prediction_type]["mae"] < baseline_metrics[prediction_type]["mae"]
        )
    assert metrics["occupancy"]["r2"] > 0.6
    assert metrics["energy"]["r2"] > 0.25


def test_room_forecasts_use_full_history(spark):
    history = [
        reading(
            time_at(weeks=-weeks, hours=-n),
            room_id=room_id,
            sensor_type="energy",
            avg_value=usage,
        )
        for room_id, usage, week_offsets in [
            ("r1", 8.0, (30, 200)),
            ("thirsty", 24.0, (200,)),
        ]
        for weeks in week_offsets
        for n in range(24 * 7)
    ]
    rooms_df = make_df(spark, "rooms", [room(), room("thirsty")])
    forecasts_df = forecast_rooms(
        make_df(spark, "sensor_readings", history), rooms_df, time_at()
    )
    predicted = dict(values(forecasts_df, "room_id", "predicted_value"))
    assert 4 < predicted["r1"] < 12 and predicted["thirsty"] > 1.5 * predicted["r1"]


def test_room_without_readings_falls_back_to_peer_forecast_with_lower_confidence(spark):
    history = [
        reading(time_at(hours=-n), sensor_type="energy", avg_value=8.0)
        for n in range(60)
    ]
    history += [
        reading(sensor_type="energy", avg_value=missing) for missing in (None, math.nan)
    ]
    history.append(reading(time_at(seconds=1), sensor_type="energy", avg_value=1e6))
    rooms_df = make_df(
        spark,
        "rooms",
        [room(), room("silent"), room("odd", capacity=0, room_type=None)],
    )
    forecasts_df = forecast_rooms(
        make_df(spark, "sensor_readings", history), rooms_df, time_at()
    )
    assert forecasts_df.filter("prediction_type = 'occupancy'").isEmpty()
    energy_df = forecasts_df.filter("prediction_type = 'energy'")
    assert values(energy_df, "predicted_value") == pytest.approx([8] * 3)
    confidence = dict(values(energy_df, "room_id", "confidence"))
    assert 0 < confidence["silent"] < 0.5 < confidence["r1"] < 1


def test_every_room_gets_both_forecasts_with_deterministic_ids(spark, awkward):
    first_df, second_df = (
        predictions.room_forecast_publish(spark, awkward) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)
    assert first_df.dropna().select("prediction_id").distinct().count() == 2 * 8
