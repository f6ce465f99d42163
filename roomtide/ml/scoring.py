"""Batch and streaming scoring of raw rows with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.ml.datasets import Dataset
from roomtide.ml.features import build_feature_table, numeric_columns
from roomtide.ml.training import SavedModel
from roomtide.sources.catalog import Warehouse
from roomtide.sources.csv_files import replace_missing_with_null
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.runner import StreamSchedule, start


def score(raw_df: DataFrame, dataset: Dataset, saved_model: SavedModel) -> DataFrame:
    """Return a prediction for each of the dataset's raw rows, using the model's label encoding."""
    features_df = build_feature_table(
        replace_missing_with_null(dataset.rows_in(raw_df)), dataset, saved_model.codes
    )
    return saved_model.model.transform(features_df).select(
        "row_id", "predicted", F.lit(saved_model.version).alias("model_version")
    )


def start_scoring(
    raw_df: DataFrame,
    dataset: Dataset,
    saved_model: SavedModel,
    warehouse: Warehouse,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Start a streaming query that scores raw rows into the ``<dataset>_scores`` outbox."""
    name = f"{dataset.name}_scores"
    outbox = warehouse.outbox(name)
    outbox.create(score(raw_df, dataset, saved_model).schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        outbox.publish(score(batch_df, dataset, saved_model), batch)

    # Each micro-batch is cached in full, so drop numeric columns excluded for target leakage.
    leakage_cols = [
        column for column in numeric_columns(raw_df) if column in dataset.leaking
    ]
    return start(
        name, dataset.rows_in(raw_df).drop(*leakage_cols), write_batch, schedule
    )
