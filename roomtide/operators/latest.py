"""Select the maximum row or the top N rows per key.

Each task reduces its rows before the shuffle, so a hot key shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200


def max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` for each key, with nulls sorting lowest.

    ``extra_aggs`` holds additional named aggregates, computed over each key in the same pass.
    """
    extra_aggs = extra_aggs or {}
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_best"), *agg_exprs
    )
    return max_df.select(*keys, "_best.*", *extra_aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with the row number as ``seq``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("seq", row_number).filter(F.col("seq") <= n)


def first_pages(
    df: DataFrame,
    filters: Mapping[str, Column],
    label_col: str,
    order_by: Sequence[Column | str],
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the first page for each filter in one scan, with the filter name in ``label_col``."""
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}, not {limit}")
    labels = F.array(*[F.when(condition, name) for name, condition in filters.items()])
    labeled_df = df.withColumn(label_col, F.explode(labels)).filter(
        F.col(label_col).isNotNull()
    )
    return top_n_per_key(labeled_df, [label_col], order_by, limit).select(
        label_col, "seq", *df.columns
    )
