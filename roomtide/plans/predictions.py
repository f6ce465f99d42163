"""Queries over stored predictions: validity filtering and accuracy evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import MICROSECOND, timestamp_literal, shift_timestamp
from roomtide.functions.metrics import regression_metrics
from roomtide.operators.intervals import min_timestamp, mean_within_intervals
from roomtide.operators.latest import DEFAULT_PAGE_SIZE, first_pages, top_n_per_key
from roomtide.operators.ordering import with_row_number
from roomtide.schemas import PREDICTION_TYPES

_DETAIL_COLUMNS = (
    "prediction_type",
    "prediction_id",
    "ts",
    "predicted_value",
    "confidence",
    "model_version",
    "valid_until",
)


def filter_valid_predictions(predictions: DataFrame, now: datetime) -> DataFrame:
    """Return predictions that are still valid at ``now``."""
    return predictions.filter(F.col("valid_until") >= timestamp_literal(now)).select(
        "room_id", *_DETAIL_COLUMNS
    )


def get_latest_predictions_by_type(
    predictions: DataFrame,
    now: datetime,
    types: Sequence[str] = ("all", *PREDICTION_TYPES),
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the first page of valid predictions per type filter, newest first.

    The ``all`` filter matches every prediction type.
    """
    filters = {
        name: F.lit(True) if name == "all" else F.col("prediction_type") == name
        for name in types
    }
    return first_pages(
        filter_valid_predictions(predictions, now),
        filters,
        "type_filter",
        _newest_first_order(),
        limit,
    )


def current(predictions: DataFrame, now: datetime) -> DataFrame:
    """Return the latest valid energy and occupancy predictions for each room."""
    valid_df = filter_valid_predictions(predictions, now).filter(
        F.col("prediction_type").isin(*PREDICTION_TYPES)
    )
    return top_n_per_key(
        valid_df, ["room_id", "prediction_type"], _newest_first_order()
    ).drop("seq")


def rank_valid_predictions_by_room(predictions: DataFrame, now: datetime) -> DataFrame:
    """Rank valid predictions newest first within each room and add the room's total count."""
    ranked_df = with_row_number(
        filter_valid_predictions(predictions, now),
        _newest_first_order(),
        ["room_id"],
        total="room_total",
    )
    return ranked_df.select("room_id", "seq", "room_total", *_DETAIL_COLUMNS)


def with_actuals(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each prediction with ``actual``, the mean sensor reading over its validity interval."""
    prediction_cols = [
        "prediction_id",
        "prediction_type",
        "model_version",
        "predicted_value",
    ]
    intervals_df = predictions.select(
        *prediction_cols,
        "room_id",
        F.col("ts").alias("since"),
        shift_timestamp("valid_until", MICROSECOND).alias("until"),
    )
    actuals_df = readings.filter(F.col("ts") >= min_timestamp(predictions, "ts"))
    actuals_df = actuals_df.withColumnRenamed("sensor_type", "prediction_type")
    # Most sensor types have no predictions. Pre-filter on a bitmask of the predicted types to
    # avoid shuffling those readings.
    type_bit = F.expr("shiftleft(1L, hash(prediction_type))")
    predicted_types_mask = predictions.agg(F.bit_or(type_bit)).scalar()
    actuals_df = actuals_df.filter(type_bit.bitwiseAND(predicted_types_mask) != 0)
    join_keys = ["room_id", "prediction_type"]
    means_df = mean_within_intervals(
        intervals_df, actuals_df, join_keys, "ts", prediction_cols, "avg_value"
    )
    return means_df.select(*prediction_cols, F.col("mean").alias("actual"))


def compute_error_metrics(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute error metrics per prediction type and model version, over predictions with actuals."""
    return (
        with_actuals(predictions, readings)
        .groupBy("prediction_type", "model_version")
        .agg(
            F.count("*").alias("prediction_count"),
            *regression_metrics(F.col("actual"), F.col("predicted_value")),
        )
    )


def _newest_first_order() -> list[Column]:
    return [F.desc("ts"), F.asc("prediction_id")]
