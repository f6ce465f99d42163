"""Tests comparing histogram-based gradient boosting with Spark ML. All data is synthetic."""

from __future__ import annotations

import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from roomtide.ml import boosting, model
from roomtide.ml.datasets import ENERGY
from roomtide.ml.features import is_held_out
from tests.rows import values

SMALL_MODEL_SPEC = replace(ENERGY, target="load", trees=3, depth=7)


@pytest.fixture(scope="module")
def features(spark):
    def random_int(seed: int, upper_bound: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))

    hour = random_int(1, 24)
    heat = random_int(2, 900) / 7 - 20
    is_open = random_int(3, 2)
    load = F.sin(hour / 4) * 30 * is_open + heat / 3 + random_int(4, 1000) / 99
    columns = {
        "hour": hour,
        "year": F.lit(2026),
        "heat": heat,
        "is_open": is_open,
        "load": load,
    }
    return (
        spark.range(0, 3000, 1, 1)
        .withColumns(columns)
        .withColumnRenamed("id", "row_id")
    )


def predict_values(fitted_model, features) -> list[float]:
    return [
        prediction
        for _, prediction in values(
            fitted_model.transform(features), "row_id", "predicted"
        )
    ]


def test_boosted_trees_match_spark_ml(features, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    custom_model = model.fit(features, SMALL_MODEL_SPEC)
    monkeypatch.setattr(model, "MAX_DEPTH_BY_LEVEL", SMALL_MODEL_SPEC.depth - 1)
    spark_ml_model = model.fit(features, SMALL_MODEL_SPEC)
    assert predict_values(custom_model, features) == predict_values(
        spark_ml_model, features
    )
    assert (
        custom_model.stages[1].featureImportances
        == spark_ml_model.stages[1].featureImportances
    )


def test_histogram_subtraction_gives_same_fit_from_half_the_rows(features, monkeypatch):
    train_df = features.where(~is_held_out(SMALL_MODEL_SPEC))
    expected = predict_values(model.fit(features, SMALL_MODEL_SPEC), train_df)
    level_row_counts = []
    original_histograms = boosting._histograms

    def record_row_counts(blocks, tree, level, nodes, layout, slope):
        histograms = original_histograms(blocks, tree, level, nodes, layout, slope)
        level_row_counts.append((level, histograms[0].sum() / len(layout.widths)))
        return histograms

    monkeypatch.setattr(boosting, "_histograms", record_row_counts)
    monkeypatch.setattr(boosting, "SHARE_SUMS_ABOVE_ROWS", 0)
    monkeypatch.setattr(boosting, "_MAX_SUMS_TO_DRIVER", 2)
    monkeypatch.setattr(model, "MAX_ROWS_PER_TASK", 1000)
    assert predict_values(
        model.fit(features, SMALL_MODEL_SPEC), train_df
    ) == pytest.approx(expected, abs=1e-9)
    total = len(expected)
    assert all(
        count <= total / 2 if level else count == total
        for level, count in level_row_counts
    )


def test_large_input_is_cached_as_packed_bins_and_one_residual(features, monkeypatch):
    cached_bytes = []
    original_histograms = boosting._histograms

    def record_cache_size(blocks, *args):
        arrays = [
            array for block in blocks.collect() for array in block if array is not None
        ]
        cached_bytes.append(sum(array.nbytes for array in arrays))
        return original_histograms(blocks, *args)

    monkeypatch.setattr(boosting, "_histograms", record_cache_size)
    monkeypatch.setattr(boosting, "SHARE_SUMS_ABOVE_ROWS", 0)
    model.fit(features, replace(SMALL_MODEL_SPEC, depth=1))
    # Bytes per row: 1 for heat, 1 for the other three features combined, and 8 for the residual.
    assert (
        cached_bytes
        == [10 * features.where(~is_held_out(SMALL_MODEL_SPEC)).count()]
        * SMALL_MODEL_SPEC.trees
    )


def test_compact_layout_preserves_node_gains_and_moments(features, monkeypatch):
    train_df = features.select(
        [F.col(name).cast("double") for name in features.columns[1:]]
    )
    thresholds = list(
        map(boosting.split_candidates, train_df.toPandas().to_numpy().T[:-1])
    )

    def compute_node_stats() -> np.ndarray:
        trees = boosting.fit_boosted_trees(
            train_df, 3000, thresholds, rounds=2, depth=2, rate=0.1
        )
        return np.array([[tree.gain, *tree.moments] for tree in trees])

    expected = compute_node_stats()
    monkeypatch.setattr(boosting, "SHARE_SUMS_ABOVE_ROWS", 0)
    assert compute_node_stats() == pytest.approx(expected, rel=1e-9, abs=1e-8)


def test_compact_layout_does_not_split_on_rounding_errors(features, monkeypatch):
    monkeypatch.setattr(boosting, "SHARE_SUMS_ABOVE_ROWS", 0)
    train_df = features.select("heat", F.lit(0.1).alias("load"))
    (tree,) = boosting.fit_boosted_trees(
        train_df, 3000, [np.arange(100.0)], rounds=1, depth=2, rate=0.1
    )
    assert not tree.gain.any()


def test_worker_tuning_excludes_existing_objects_from_gc(spark):
    tune_worker = boosting._tune_worker

    def measure_tracked_fraction(num_objects: int) -> float:
        objects = [[] for _ in range(num_objects)]
        tune_worker()
        return len(gc.get_objects()) / len(objects)

    assert (
        spark.sparkContext.parallelize([50_000], 1).map(measure_tracked_fraction).sum()
        < 0.01
    )


def test_error_curve_matches_spark_ml_without_row_by_row_scoring(features, monkeypatch):
    fitted_model = model.fit(features, SMALL_MODEL_SPEC)
    with monkeypatch.context() as patch:
        patch.setattr(model, "MAX_DEPTH_BY_LEVEL", SMALL_MODEL_SPEC.depth - 1)
        expected = np.array(
            model.error_curve(fitted_model, features, SMALL_MODEL_SPEC).collect()
        )
    monkeypatch.delattr(GBTRegressionModel, "evaluateEachIteration")
    curve = np.array(
        model.error_curve(fitted_model, features, SMALL_MODEL_SPEC).collect()
    )
    assert curve == pytest.approx(expected, rel=1e-12)
    no_holdout_df = model.error_curve(
        fitted_model, features, replace(SMALL_MODEL_SPEC, test_share=0)
    )
    assert (
        np.isnan(values(no_holdout_df, "test_rmse")).tolist()
        == [True] * SMALL_MODEL_SPEC.trees
    )


def test_constant_target_produces_no_splits(features):
    fitted_model = model.fit(features.withColumn("load", F.lit(2.5)), SMALL_MODEL_SPEC)
    assert set(predict_values(fitted_model, features)) == {2.5}
    assert not fitted_model.stages[1].featureImportances.toArray().any()


def test_bin_indices_fit_in_one_byte():
    assert boosting.split_candidates(np.array([3.0, 1.0, 1.0, 0.0])).tolist() == [
        0.5,
        2.0,
    ]
    for size in (256, 257, 10_000):
        assert (
            len(boosting.split_candidates(np.arange(size) / 3)) == boosting.MAX_BINS - 1
        )
