"""Aggregate expressions for evaluating predictions. Rows with a null actual value are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: Column | str) -> Column:
    """Return whether a group has more than one distinct value. Exact, unlike a zero-variance check."""
    return F.min(column) < F.max(column)


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``scored_count``, ``mean_actual``, ``mean_predicted``, ``mae``, ``rmse`` and ``r2``.

    ``r2`` is null when all actual values are equal.
    """
    error = predicted - actual
    mean_squared_error = F.avg(error * error)
    unexplained_variance_ratio = F.try_divide(mean_squared_error, F.var_pop(actual))
    return [
        F.count(actual).alias("scored_count"),
        F.avg(actual).alias("mean_actual"),
        F.avg(F.when(actual.isNotNull(), predicted)).alias("mean_predicted"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mean_squared_error).alias("rmse"),
        F.when(has_multiple_values(actual), 1 - unexplained_variance_ratio).alias("r2"),
    ]
