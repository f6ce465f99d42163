"""Gap-based sessionization of timestamped rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import period_index, shift_timestamp
from roomtide.operators.summaries import Measure


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    max_gap: timedelta,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return one row per key and session, with ``started_at``, ``ended_at`` and any measures.

    Consecutive rows at most ``max_gap`` apart form a session. Rows in the same ``max_gap``-wide
    time bucket always share a session, so they are pre-aggregated before the shuffle. The rows
    left per key are therefore bounded by its time range rather than its row count.
    """
    measures = measures or {}
    buckets_df = df.groupBy(*keys, period_index(ts_col, max_gap).alias("_period")).agg(
        F.min(ts_col).alias("started_at"),
        F.max(ts_col).alias("ended_at"),
        *[measure.partial.alias(name) for name, measure in measures.items()],
    )
    window = Window.partitionBy(*keys).orderBy("_period")
    is_new_session = F.col("started_at") > shift_timestamp(
        F.lag("ended_at").over(window), max_gap
    )
    return (
        buckets_df.withColumn("_after_gap", is_new_session)
        .withColumn("_episode", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[measure.merge(name).alias(name) for name, measure in measures.items()],
        )
        .drop("_episode")
    )
