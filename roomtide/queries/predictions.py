"""Queries over room forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roomtide.ml.room_forecasts import forecast_rooms
from roomtide.operators.latest import DEFAULT_PAGE_SIZE
from roomtide.plans import predictions
from roomtide.queries.common import AS_OF, create_run_warehouse
from roomtide.sources.inputs import read_table, read_tables


def newest_valid_predictions(
    spark: SparkSession,
    folder: str,
    now: datetime = AS_OF,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the latest valid forecasts overall and per type. Rejects a ``limit`` above 200."""
    return predictions.get_latest_predictions_by_type(
        read_table(spark, folder, "ml_predictions"), now, limit=limit
    )


def current_room_forecasts(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest valid energy and occupancy forecasts for each room."""
    return predictions.current(read_table(spark, folder, "ml_predictions"), now)


def room_valid_predictions(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return all unexpired forecasts for each room, newest first."""
    return predictions.rank_valid_predictions_by_room(
        read_table(spark, folder, "ml_predictions"), now
    )


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate stored forecasts against actual readings, per type and model version."""
    return predictions.compute_error_metrics(
        *read_tables(spark, folder, "ml_predictions", "sensor_readings")
    )


def room_forecast_publish(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Append new energy and occupancy forecasts for each room and return the inserted rows."""
    warehouse = create_run_warehouse(
        spark, ml_predictions=read_table(spark, folder, "ml_predictions")
    )
    forecasts_df = forecast_rooms(
        *read_tables(spark, folder, "sensor_readings", "rooms"), now
    )
    return (
        warehouse.table("ml_predictions")
        .insert_absent(forecasts_df)
        .select(forecasts_df.columns)
    )
