"""Running aggregates, row numbers and exact quantiles over groups of any size.

A window function sends a whole group to one task. These operators range-partition the rows
instead, so that a large group spans many partitions. Each partition is scanned independently,
starting from one summary row that aggregates the group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.session import checkpoint


def sort_balanced(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but spread rows with equal sort keys over many tasks to avoid skew."""
    salted_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(*order_by, "_source").drop("_source")
    return partitioned_df.sortWithinPartitions(*order_by)


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into balanced range partitions and add each row's group, partition id and position."""
    indexed_df = sort_balanced(df, [*group_by, *order_by]).select(
        *df.columns,
        F.struct(*(group_by or [F.lit(0)])).alias("_group"),
        F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().alias("_place"),
    )
    # Range bounds are sampled, so checkpoint to ensure that both downstream branches, and any
    # retried task, see the same partitioning.
    return checkpoint(indexed_df)


def with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value_col: Column,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value_col`` within each group.

    ``agg_func`` must be able to merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    ``total`` optionally names a second column for the aggregate of the whole group.
    """
    partitioned_df = _range_partition(
        df.withColumn("_value", value_col), group_by, order_by
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(agg_func("_value").alias("_own"))
        .select(
            "_group",
            "_slice",
            agg_func("_own").over(preceding_window).alias("_value"),
            agg_func("_own").over(group_window).alias("_total"),
        )
    )

    # Summary rows have a null position, so each sorts before the data rows of its partition.
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(F.asc_nulls_first("_place"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = {output_col: agg_func("_value").over(running_window)}
    if total:
        new_cols[total] = F.first("_total").over(running_window)
    return (
        partitioned_df.unionByName(summaries_df, allowMissingColumns=True)
        .withColumns(new_cols)
        .filter(F.col("_place").isNotNull())
        .select(*df.columns, *new_cols)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add ``seq``, the 1-based row number within each group.

    ``total`` optionally names a second column for the group's row count.

    Positions within a partition are consecutive, so one offset per group and partition converts
    them to row numbers. Without groups there is one offset per partition, so the offsets are
    broadcast and the sorted rows are not shuffled again.
    """
    partitioned_df = _range_partition(df, group_by, order_by)
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            "_group",
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_total"),
        )
    )
    new_cols = {"seq": F.col("_place") + F.col("_shift")}
    if total:
        new_cols[total] = F.col("_total")
    joined_df = partitioned_df.join(
        offsets_df if group_by else F.broadcast(offsets_df), ["_group", "_slice"]
    )
    return joined_df.withColumns(new_cols).select(*df.columns, *new_cols)


def value_ranks(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its frequency and rank.

    ``copies`` is the value's frequency, ``rank`` the cumulative count up to and including the
    value, and ``value_count`` the number of non-null values in the group.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*group_by, value_col).agg(
        F.count("*").alias("copies")
    )
    return with_running_aggregate(
        counts_df, group_by, [value_col], F.sum, F.col("copies"), "rank", "value_count"
    )


def quantiles(
    ranks_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from ``value_ranks`` output.

    ``probabilities`` maps each output column name to its quantile probability.
    """

    def build_quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = F.min(F.when(F.col("rank") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("rank") > F.ceil(position), F.col(value_col)))
        interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(interpolated)

    return ranks_df.groupBy(*group_by).agg(
        *[
            build_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
