"""Histograms, box plot statistics and pairwise correlations for charts.

Groups can be any size, but the caller must ensure that the grouping columns have low cardinality,
because one row of statistics per group is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.metrics import has_multiple_values
from roomtide.operators.joins import null_safe_join
from roomtide.operators.ordering import quantiles

WHISKER_IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    """Count values in ``bins`` equal-width bins over each group's range, including empty bins.

    The last bin includes its upper edge. A group with one distinct value gets a range of width 1.
    Returns ``bin``, ``bin_low``, ``bin_high``, ``value_count`` and ``group_mean`` per group.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull()).select(*group_by, value_col)
    padding = F.when(has_multiple_values(value_col), 0.0).otherwise(0.5)
    ranges_df = non_null_df.groupBy(*group_by).agg(
        (F.min(value_col) - padding).alias("_low"),
        (F.max(value_col) + padding).alias("_high"),
        F.avg(value_col).alias("group_mean"),
    )
    low = F.col("_low")
    span = F.col("_high") - F.col("_low")
    bin_index = F.floor(F.try_divide((F.col(value_col) - low) * bins, span))
    counts_df = (
        null_safe_join(non_null_df, F.broadcast(ranges_df), group_by, "inner")
        .groupBy(
            *ranges_df.columns,
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .count()
        .groupBy(*ranges_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_counts"
            )
        )
    )

    def bin_edge(index: Column) -> Column:
        return low + index * span / bins

    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *group_by,
        "bin",
        bin_edge(F.col("bin")).alias("bin_low"),
        bin_edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.try_element_at("_counts", "bin"), F.lit(0)).alias("value_count"),
        "group_mean",
    )


def box_stats(
    ranks_df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group of ``value_ranks`` output."""
    quartiles_df = quantiles(
        ranks_df, group_by, value_col, {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    max_whisker_length = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_low_outlier = F.col(value_col) < F.col("q1") - max_whisker_length
    is_high_outlier = F.col(value_col) > F.col("q3") + max_whisker_length
    return (
        null_safe_join(ranks_df, F.broadcast(quartiles_df), group_by, "inner")
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, F.col(value_col))), "q1").alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(~is_high_outlier, F.col(value_col))), "q3").alias(
                "whisker_high"
            ),
            F.sum(F.when(is_low_outlier, F.col("copies")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(F.when(is_high_outlier, F.col("copies")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def correlations(
    df: DataFrame, group_by: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair per group.

    Each pair uses the rows where both columns are non-null, counted in ``pair_count``. The
    correlation is null if either column is constant over those rows. Rows are pre-aggregated by
    null pattern, so a pair needs only one product per row and then sums the patterns in which
    both of its columns are present.
    """
    columns = sorted({name for pair in pairs for name in pair})

    def column_stats(name: str) -> Column:
        return F.struct(
            F.sum(name).alias("sum"),
            F.sum(F.col(name) * F.col(name)).alias("squares"),
            F.min(name).alias("min"),
            F.max(name).alias("max"),
        )

    pattern_stats_df = (
        _center_by_group(df, group_by, columns)
        .groupBy(*group_by, *[F.isnull(name) for name in columns])
        .agg(
            F.count("*").alias("count"),
            F.map_from_arrays(
                F.lit(columns), F.array(*map(column_stats, columns))
            ).alias("figures"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"),
        )
    )
    is_complete_pair = F.col("product").isNotNull()
    pair_stats_df = (
        pattern_stats_df.select("*", F.posexplode("products").alias("pair", "product"))
        .withColumn("column_a", F.get(F.lit([a for a, _ in pairs]), "pair"))
        .withColumn("column_b", F.get(F.lit([b for _, b in pairs]), "pair"))
        .withColumn("a", F.when(is_complete_pair, F.col("figures")[F.col("column_a")]))
        .withColumn("b", F.when(is_complete_pair, F.col("figures")[F.col("column_b")]))
    )
    pair_count = F.sum(F.when(is_complete_pair, F.col("count")).otherwise(0))

    def comoment(product_col: str, left: str, right: str) -> Column:
        return pair_count * F.sum(product_col) - F.sum(f"{left}.sum") * F.sum(
            f"{right}.sum"
        )

    denominator = F.sqrt(
        comoment("a.squares", "a", "a") * comoment("b.squares", "b", "b")
    )
    is_defined = (F.min("a.min") < F.max("a.max")) & (F.min("b.min") < F.max("b.max"))
    return pair_stats_df.groupBy(*group_by, "column_a", "column_b").agg(
        pair_count.alias("pair_count"),
        F.when(
            is_defined, F.try_divide(comoment("product", "a", "b"), denominator)
        ).alias("correlation"),
    )


def _center_by_group(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Subtract the group mean from each column to keep sums of squares numerically stable."""
    means_df = df.groupBy(*group_by).agg(
        *[F.avg(name).alias(f"_mean_{name}") for name in columns]
    )
    return null_safe_join(df, F.broadcast(means_df), group_by, "inner").select(
        *group_by,
        *[(F.col(name) - F.col(f"_mean_{name}")).alias(name) for name in columns],
    )
