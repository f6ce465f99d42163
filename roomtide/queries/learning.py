"""Queries for feature engineering and for training and evaluating the three models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.ml.datasets import (
    CANTEEN,
    DATASETS,
    ENERGY,
    LIBRARY,
    Dataset,
    read_csv_export,
    read_dataset,
    read_exports,
    write_csv_export,
)
from roomtide.ml.features import fit_label_encoding, is_held_out
from roomtide.ml.model import error_curve, fit
from roomtide.ml.scoring import start_scoring
from roomtide.ml.training import Workspace
from roomtide.operators.joins import union_all
from roomtide.queries.common import available_now_schedule, create_run_warehouse
from roomtide.session import run_in_parallel, new_run_folder
from roomtide.sources.inputs import read_table, read_table_stream
from roomtide.streaming.runner import await_queries


def forecast_training_run(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Run the full training pipeline on the raw exports and return the insights report."""
    workspace = _create_workspace(spark)
    workspace.run(folder, datasets)
    return workspace.insights()


def csv_dataset_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three datasets to CSV and reload them with declared types and null handling."""
    export_dir = new_run_folder(spark, "exports")

    def round_trip_csv(dataset: Dataset) -> DataFrame:
        write_csv_export(read_table(spark, folder, dataset.table), export_dir, dataset)
        return read_csv_export(spark, export_dir, dataset).select(
            "dataset",
            "row_id",
            "ts",
            "building_id",
            "activity_type",
            "active_events",
            "holiday_name",
            "is_weekend",
            F.col(dataset.target).alias("target"),
        )

    return union_all(
        run_in_parallel(
            spark, *[partial(round_trip_csv, dataset) for dataset in DATASETS]
        )
    )


def energy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the energy model's numeric feature table."""
    return _build_features(spark, folder, ENERGY)


def canteen_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the canteen model's numeric feature table, excluding columns that leak the target."""
    return _build_features(spark, folder, CANTEEN)


def library_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the library model's numeric feature table, excluding columns that leak the target."""
    return _build_features(spark, folder, LIBRARY)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label encoding mappings for the three feature tables."""
    return fit_label_encoding(read_exports(spark, folder, DATASETS))


def holdout_split(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Assign each row to the train or test ``subset`` using a reproducible random split."""

    def assign_subset(dataset: Dataset) -> DataFrame:
        subset = F.when(is_held_out(dataset), "test").otherwise("train").alias("subset")
        return read_dataset(spark, folder, dataset).select("dataset", "row_id", subset)

    return union_all(map(assign_subset, datasets))


def energy_model(
    spark: SparkSession, folder: str, dataset: Dataset = ENERGY
) -> DataFrame:
    """Train the hourly building energy model and return its holdout predictions."""
    return _train_models(spark, folder, [dataset]).predictions(dataset)


def canteen_model(
    spark: SparkSession, folder: str, dataset: Dataset = CANTEEN
) -> DataFrame:
    """Train the half-hourly canteen occupancy model and return its holdout predictions."""
    return _train_models(spark, folder, [dataset]).predictions(dataset)


def library_model(
    spark: SparkSession, folder: str, dataset: Dataset = LIBRARY
) -> DataFrame:
    """Train the half-hourly library room occupancy model and return its holdout predictions."""
    return _train_models(spark, folder, [dataset]).predictions(dataset)


def feature_importance(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return each model's top 15 features by importance."""
    return _train_models(spark, folder, datasets).importances(datasets)


def saved_model_scoring(
    spark: SparkSession, folder: str, dataset: Dataset = CANTEEN
) -> DataFrame:
    """Score a stream of raw canteen rows with the latest saved model and its label encoding."""
    saved_model = _train_models(spark, folder, [dataset]).saved_model(dataset)
    warehouse = create_run_warehouse(spark)
    stream_df = read_table_stream(spark, folder, dataset.table)
    await_queries(
        start_scoring(
            stream_df,
            dataset,
            saved_model,
            warehouse,
            available_now_schedule(warehouse),
        )
    )
    return warehouse.outbox(f"{dataset.name}_scores").events()


def boosting_error_curve(
    spark: SparkSession, folder: str, dataset: Dataset = LIBRARY
) -> DataFrame:
    """Return the library model's training and holdout error after each boosting iteration."""
    features_df = _build_features(spark, folder, dataset)
    return error_curve(fit(features_df, dataset), features_df, dataset)


def _create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_run_folder(spark, "learning"))


def _build_features(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    raw_df = read_dataset(spark, folder, dataset)
    return _create_workspace(spark).build_features(dataset, raw_df).rows


def _train_models(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset]
) -> Workspace:
    workspace = _create_workspace(spark)
    workspace.run(folder, datasets, stages=["features", "models"])
    return workspace
