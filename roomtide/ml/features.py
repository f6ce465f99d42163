"""Transform a raw export into an all-numeric feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE, period_index, utc_date, utc_hour
from roomtide.ml.datasets import Dataset, Export
from roomtide.operators.joins import union_all
from roomtide.operators.ordering import with_row_number

# The category for missing values, and the code for categories not seen during training.
UNKNOWN = "unknown"
UNSEEN_CODE = -1

_SPLIT_BUCKETS = 1_000_000


def time_features(timestamp_col: str = "ts") -> dict[str, Column]:
    """Return UTC calendar features and 0/1 flags for night, morning peak and afternoon peak."""
    day = utc_date(timestamp_col)
    hour = utc_hour(timestamp_col)
    return {
        "hour": hour,
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "day_of_year": F.dayofyear(day),
        "year": F.year(day),
        "is_night": ((hour >= 22) | (hour <= 5)).cast("int"),
        "is_morning_peak": hour.between(8, 12).cast("int"),
        "is_afternoon_peak": hour.between(13, 17).cast("int"),
    }


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the int and double columns, excluding ``row_id``."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "double") and name != "row_id"
    ]


def fit_label_encoding(exports: Sequence[Export]) -> DataFrame:
    """Build the label encoding table, numbering each column's sorted categories from 0.

    IDs are categorical too, so the table grows with the data and is never collected to the driver.
    """
    categories_df = union_all(
        export.rows.select(
            "dataset",
            F.explode(_categories_by_column(export)).alias("column_name", "category"),
        )
        for export in exports
    )
    partition_cols = ["dataset", "column_name"]
    counts_df = (
        categories_df.fillna({"category": UNKNOWN})
        .groupBy(*partition_cols, "category")
        .count()
    )
    return with_row_number(counts_df, ["category"], partition_cols).select(
        *partition_cols,
        "category",
        (F.col("seq") - 1).cast("int").alias("code"),
        F.col("count").alias("row_count"),
    )


def build_feature_table(
    df: DataFrame, dataset: Dataset, encoding_df: DataFrame
) -> DataFrame:
    """Return each row's ``row_id``, target and features, filling numeric nulls with 0."""
    encoded_df = df.fillna(UNKNOWN, list(dataset.categoricals))
    for name in dataset.categoricals:
        lookup_df = encoding_df.filter(F.col("column_name") == name).select(
            F.col("category").alias(name), F.col("code").alias(f"{name}_code")
        )
        encoded_df = encoded_df.join(lookup_df, name, "left")

    derived_features = time_features()
    if "active_events" in df.columns:
        derived_features["has_active_event"] = F.isnotnull("active_events").cast("int")
    if dataset.half_hourly:
        derived_features["half_hour"] = F.pmod(
            period_index("ts", 30 * MINUTE), F.lit(2)
        ).cast("int")
    return encoded_df.select(
        "row_id",
        *[
            F.coalesce(f"{c}_code", F.lit(UNSEEN_CODE)).alias(c)
            for c in dataset.categoricals
        ],
        *[
            name
            for name in numeric_columns(df)
            if name not in (*dataset.leaking, *derived_features)
        ],
        *[feature.alias(name) for name, feature in derived_features.items()],
    ).fillna(0)


def is_held_out(dataset: Dataset) -> Column:
    """Return a predicate that is true for rows in the test set.

    The split is based on a hash of ``row_id``. Unlike ``randomSplit``, it is deterministic across
    row orders, cluster sizes and task retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(dataset.seed), "row_id"), F.lit(_SPLIT_BUCKETS))
    return bucket < dataset.test_share * _SPLIT_BUCKETS


def _categories_by_column(export: Export) -> Column:
    """Build a map column from each categorical column's name to its value."""
    entries = [
        expr for name in export.categoricals for expr in (F.lit(name), F.col(name))
    ]
    return F.create_map(*entries).cast("map<string, string>")
