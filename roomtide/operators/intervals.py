"""Range joins between time intervals and timestamped rows that avoid a per-key cross join.

These operators take ``intervals_df`` with columns ``since`` (inclusive) and ``until`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    micros,
    period_index,
)
from roomtide.operators.summaries import Measure

# Each period is at most 60 times as long as the previous one.
TILE_PERIODS = (SECOND, MINUTE, HOUR, 2 * DAY)

# Larger than any timestamp in use, so it serves as the parent width of the longest period.
_ALL_TIME_MICROS = 2**61
_MAX_UNCUT_PERIODS = 48


def min_timestamp(df: DataFrame, ts_col: str) -> Column:
    """Return the earliest timestamp as a scalar subquery; filters on it prune the Parquet scan."""
    return df.agg(F.min(ts_col)).scalar()


def interval_join(
    intervals_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    period: timedelta = HOUR,
) -> DataFrame:
    """Join each interval to the events that have the same key and a ``ts_col`` within it.

    A null ``until`` means the interval is open-ended. Intervals are exploded into the periods they
    overlap and joined on key and period. This splits hot keys by time, and an interval is only
    compared with out-of-range events in its first and last period.
    """
    candidates_df = events_df.filter(
        F.col(ts_col) >= min_timestamp(intervals_df, "since")
    )
    bucketed_df = candidates_df.withColumn("_period", period_index(ts_col, period))

    # One period range per calendar day with events. Only open-ended and long intervals are
    # clipped to these ranges.
    daily_ranges_df = (
        bucketed_df.groupBy(period_index(ts_col, DAY))
        .agg(F.min("_period").alias("_first"), F.max("_period").alias("_last"))
        .agg(F.collect_list(F.struct("_first", "_last")))
    )
    since = period_index("since", period)
    until = period_index("until", period)
    full_range = F.array(F.struct(since.alias("_first"), until.alias("_last")))
    is_short = until - since <= _MAX_UNCUT_PERIODS
    first = F.greatest("_first", since)
    last = F.least("_last", until)
    candidate_ranges = F.filter(
        "_stretches", lambda period_range: period_range["_last"] >= since
    )
    exploded_df = (
        intervals_df.filter(F.col("since").isNotNull())
        .withColumn(
            "_stretches",
            F.when(is_short, full_range).otherwise(daily_ranges_df.scalar()),
        )
        .select(*intervals_df.columns, F.inline(candidate_ranges))
        .filter(first <= last)
        .select(
            *intervals_df.columns, F.explode(F.sequence(first, last)).alias("_period")
        )
    )
    before_end = F.col("until").isNull() | (F.col(ts_col) < F.col("until"))
    in_interval = (F.col(ts_col) >= F.col("since")) & before_end
    return (
        bucketed_df.join(exploded_df, [*keys, "_period"])
        .filter(in_interval)
        .drop("_period")
    )


def aggregate_within_intervals(
    intervals_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    group_by: Sequence[str],
    measures: Mapping[str, Measure],
    periods: Sequence[timedelta] = TILE_PERIODS,
) -> DataFrame:
    """Aggregate the events within intervals, grouped by the intervals' ``group_by`` columns.

    Events are pre-aggregated into tiles, per timestamp and per period at each granularity. Each
    interval is then covered with the largest tiles that fit, so it reads a few dozen partial
    aggregates per level regardless of its event count. Unlike differencing cumulative sums, this
    loses no precision and also supports min and max. Measures are null when no events match,
    including for intervals with a null bound.
    """
    widths = [1, *map(micros, periods)]
    if any(parent_width % width for width, parent_width in pairwise(widths)):
        raise ValueError("each period must be a multiple of the one before")
    levels = F.array(
        *[
            F.struct(
                F.lit(width).cast("bigint").alias("_width"),
                F.lit(parent_width).cast("bigint").alias("_parent_width"),
            )
            for width, parent_width in pairwise([*widths, _ALL_TIME_MICROS])
        ]
    )
    probes_df = _boundary_parent_periods(intervals_df, levels, widths[1]).alias(
        "probes"
    )
    tiles_df = _build_tiles(events_df, keys, ts_col, measures, levels, widths[1]).alias(
        "tiles"
    )
    join_conditions = [
        F.col(f"probes.{name}") == F.col(f"tiles.{name}")
        for name in (*keys, "_width", "_parent")
    ]
    in_interval = (F.col("_start") >= F.col("_since")) & (
        F.col("_end") <= F.col("_until")
    )
    return (
        probes_df.join(tiles_df, [*join_conditions, in_interval], "left")
        .groupBy(*[f"probes.{name}" for name in group_by])
        .agg(*[measure.merge(name).alias(name) for name, measure in measures.items()])
    )


def mean_within_intervals(
    intervals_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    group_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Compute ``value_count`` and ``mean`` within intervals; see ``aggregate_within_intervals``."""
    measures = {
        "_sum": Measure(F.sum(value_col), F.sum),
        "_count": Measure(F.count("*"), F.sum),
    }
    non_null_df = events_df.filter(F.col(value_col).isNotNull())
    return aggregate_within_intervals(
        intervals_df, non_null_df, keys, ts_col, group_by, measures
    ).select(
        *group_by,
        F.coalesce("_count", F.lit(0)).alias("value_count"),
        (F.col("_sum") / F.col("_count")).alias("mean"),
    )


def _build_tiles(
    events_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    measures: Mapping[str, Measure],
    levels: Column,
    base_width: int,
) -> DataFrame:
    """Pre-aggregate the measures per key and period at every level, with each tile's parent period.

    Most timestamps are aligned to ``base_width``, the width of the shortest period. These skip the
    per-timestamp level and are stored one level up, as tiles one microsecond wide.
    """
    epoch_micros = F.unix_micros(ts_col)
    width = F.col("_width")
    is_aligned = F.pmod(epoch_micros, F.lit(base_width)) == 0
    tile_start = epoch_micros - F.pmod(epoch_micros, width)
    return (
        events_df.filter(F.col(ts_col).isNotNull())
        .select("*", F.inline(levels))
        .filter(~is_aligned | (width >= base_width))
        .groupBy(
            *keys,
            "_width",
            floor_div(epoch_micros, F.col("_parent_width")).alias("_parent"),
            tile_start.alias("_start"),
            (
                tile_start
                + F.when(is_aligned & (width == base_width), 1).otherwise(width)
            ).alias("_end"),
        )
        .agg(*[measure.partial.alias(name) for name, measure in measures.items()])
    )


def _boundary_parent_periods(
    intervals_df: DataFrame, levels: Column, base_width: int
) -> DataFrame:
    """Return the partially covered parent periods, at most two, for each interval and level.

    Only their tiles are needed, because a fully covered parent is itself a tile one level up.
    """
    since = F.col("_since")
    until = F.col("_until")
    parent_width = F.col("_parent_width")
    boundary_parents = F.array_distinct(
        F.array(floor_div(since, parent_width), floor_div(until - 1, parent_width))
    )
    parent = F.col("_parent")
    covers_parent = (parent > floor_div(since - 1, parent_width)) & (
        parent < floor_div(until, parent_width)
    )
    return (
        intervals_df.withColumns(
            {"_since": F.unix_micros("since"), "_until": F.unix_micros("until")}
        )
        .select("*", F.inline(levels))
        # Skip levels wider than the interval, except those that hold single-timestamp tiles.
        .filter((F.col("_width") <= base_width) | (until - F.col("_width") >= since))
        .withColumn("_parent", F.explode(boundary_parents))
        .filter(~F.coalesce(covers_parent, F.lit(False)))
    )
