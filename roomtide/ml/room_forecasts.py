"""Energy and occupancy forecasts for every room, including rooms with no readings.

One Poisson regression per prediction type is fitted across all rooms. It estimates a baseline from
room type and size, hour of day, a weekend flag and the campus-wide level at the time. Each room's
own history then scales the baseline, with more weight for longer histories. There is no lookback
limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    HOUR,
    WEEK,
    floor_div,
    timestamp_literal,
    timestamp_sequence,
    is_weekend,
    micros,
    period_start,
    utc_hour,
)
from roomtide.functions.values import stable_uuid
from roomtide.operators.joins import union_all
from roomtide.schemas import PREDICTION_TYPES, ROOM_TYPES
from roomtide.session import checkpoint, run_in_parallel

MODEL_VERSION = "seasonal-poisson-2"
HORIZON = 6 * HOUR
RIDGE_PENALTY = 0.005
# Shrinkage prior: a room's own scale factor gets a weight of 0.5 at this many observed hours.
PRIOR_HOURS = 30

# History is bucketed by age into eras, each with its own coefficient. Recent eras span one week
# and older ones get progressively wider, so a fixed number covers any length of history.
_ERAS = 32
_ERA_GROWTH_WEEKS = 8
_REFERENCE_ROOM_SIZE = 100
_SEGMENT_COLUMNS = ["prediction_type", "room_type", "size", "era", "weekend", "hour"]


def forecast_rooms(
    readings_df: DataFrame,
    rooms_df: DataFrame,
    now: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Forecast each room's mean reading over the horizon, as rows for ``ml_predictions``.

    ``confidence``, between 0 and 1, increases with the length of the room's history and decreases
    with its error relative to the baseline. A prediction type with no readings in any room gets
    no forecasts. Prediction IDs are deterministic for a given ``now``.
    """
    room_hours_df = checkpoint(_build_room_hours(readings_df, rooms_df, now, horizon))
    actual, baseline = F.col("actual"), F.col("usual")
    room_weight = F.count(actual) / (F.count(actual) + PRIOR_HOURS)
    past_baseline_sum = F.sum(F.when(actual.isNotNull(), baseline))
    room_scale = F.coalesce(F.try_divide(F.sum(actual), past_baseline_sum), F.lit(1.0))
    relative_error = F.coalesce(
        F.try_divide(F.sum(F.abs(actual - baseline)), past_baseline_sum), F.lit(1.0)
    )
    future_baseline_mean = F.avg(F.when(actual.isNull(), baseline))
    return (
        room_hours_df.join(_fit_baselines(room_hours_df), _SEGMENT_COLUMNS)
        .groupBy("room_id", "prediction_type")
        .agg(
            (future_baseline_mean * (1 + room_weight * (room_scale - 1))).alias(
                "predicted_value"
            ),
            ((1 + room_weight) / 2 / (1 + relative_error)).alias("confidence"),
        )
        .filter(F.isnotnull("predicted_value"))
        .withColumn("ts", timestamp_literal(now))
        .select(
            stable_uuid(MODEL_VERSION, "room_id", "prediction_type", "ts").alias(
                "prediction_id"
            ),
            "ts",
            "room_id",
            "prediction_type",
            "predicted_value",
            "confidence",
            F.lit(MODEL_VERSION).alias("model_version"),
            timestamp_literal(now + horizon).alias("valid_until"),
            F.col("ts").alias("created_at"),
        )
    )


def _build_room_hours(
    readings_df: DataFrame, rooms_df: DataFrame, now: datetime, horizon: timedelta
) -> DataFrame:
    """Return observed and future room-hours with segment columns; future ``actual`` is null."""
    known_type = F.when(F.col("room_type").isin(*ROOM_TYPES), F.col("room_type"))
    log_size = F.log1p(F.greatest("capacity", F.lit(0))) - math.log(
        _REFERENCE_ROOM_SIZE
    )
    room_features_df = rooms_df.select(
        "room_id",
        known_type.otherwise("other").alias("room_type"),
        F.round(log_size, 1).alias("size"),
    )
    future_df = room_features_df.withColumn(
        "prediction_type", F.explode(F.lit(list(PREDICTION_TYPES)))
    )
    future_df = future_df.withColumn(
        "ts", F.explode(timestamp_sequence(now, math.ceil(horizon / HOUR), HOUR))
    )
    observed_df = checkpoint(
        _hourly_means(readings_df, now).join(room_features_df, "room_id")
    )
    # Age is relative to each type's latest observation; future hours are assigned to the same era.
    latest_ts_df = observed_df.groupBy("prediction_type").agg(F.max("ts").alias("last"))
    latest_ts_by_type = latest_ts_df.agg(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    age_micros = F.unix_micros(
        latest_ts_by_type[F.col("prediction_type")]
    ) - F.unix_micros("ts")
    age_weeks = floor_div(F.greatest(age_micros, F.lit(0)), micros(WEEK))
    era = F.round(_ERA_GROWTH_WEEKS * F.log1p(age_weeks / _ERA_GROWTH_WEEKS)).cast(
        "int"
    )
    time_features = {
        "era": F.least(era, F.lit(_ERAS - 1)),
        "weekend": is_weekend("ts"),
        "hour": utc_hour("ts"),
    }
    return union_all([observed_df, future_df]).withColumns(time_features).drop("ts")


def _hourly_means(readings_df: DataFrame, now: datetime) -> DataFrame:
    """Average readings per room, type and hour, so a burst of readings is one observation."""
    is_valid = (F.col("avg_value") >= 0) & (F.col("avg_value") < math.inf)
    return (
        readings_df.filter((F.col("ts") <= timestamp_literal(now)) & is_valid)
        .filter(F.col("sensor_type").isin(*PREDICTION_TYPES))
        .withColumnRenamed("sensor_type", "prediction_type")
        .groupBy("room_id", "prediction_type", period_start("ts", HOUR).alias("ts"))
        .agg(F.avg("avg_value").alias("actual"))
    )


def _fit_baselines(room_hours_df: DataFrame) -> DataFrame:
    """Fit the regressions and return each segment's baseline in the ``usual`` column.

    Fitting on count-weighted segment means is equivalent to fitting on the hourly rows, so the
    training set stays small regardless of the number of rooms.
    """
    segments_df = room_hours_df.groupBy(_SEGMENT_COLUMNS).agg(
        F.avg("actual").alias("label"), F.count("actual").alias("weight")
    )
    segments_df = checkpoint(segments_df.withColumn("features", _seasonal_features()))

    def fit_and_predict(prediction_type: str) -> DataFrame:
        type_df = segments_df.filter(F.col("prediction_type") == prediction_type)
        train_df = type_df.filter(F.col("weight") > 0)
        if train_df.isEmpty():
            return type_df.withColumn("usual", F.lit(None).cast("double"))
        regression = GeneralizedLinearRegression(
            family="poisson",
            weightCol="weight",
            predictionCol="usual",
            regParam=RIDGE_PENALTY,
            tol=0.01,
        )
        return regression.fit(train_df).transform(type_df)

    baseline_dfs = run_in_parallel(
        room_hours_df.sparkSession,
        *[partial(fit_and_predict, name) for name in PREDICTION_TYPES],
    )
    return union_all(baseline_dfs).select(*_SEGMENT_COLUMNS, "usual")


def _seasonal_features() -> Column:
    """Build the feature vector: three daily harmonics crossed with covariates, and one-hot era."""

    def one_hot(name: str, categories: Iterable) -> Column:
        return F.transform(
            F.lit(list(categories)), lambda x: (x == F.col(name)).cast("double")
        )

    angle = F.col("hour") * (2 * math.pi / 24)
    fourier_terms = F.array(
        F.lit(1.0), *[fn(angle * k) for k in (1, 2, 3) for fn in (F.sin, F.cos)]
    )
    covariates = F.array(F.lit(1.0), "size", F.col("weekend").cast("double"))
    covariates = F.concat(covariates, one_hot("room_type", ROOM_TYPES))
    interactions = F.transform(
        fourier_terms, lambda term: F.transform(covariates, lambda x: term * x)
    )
    return array_to_vector(
        F.concat(F.flatten(interactions), one_hot("era", range(_ERAS)))
    )
