"""Read a user-supplied CSV export as a training dataset, inferring its schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.values import number_or_null
from roomtide.ml.datasets import Dataset
from roomtide.operators.ordering import with_row_number
from roomtide.session import configured
from roomtide.sources.csv_files import read_csv_as_strings

_TIME_COLUMNS = ("ts", "timestamp")
_TEXT_COLUMNS = ("dataset", "active_events", "holiday_name")
# Alternative names for statistics of the target's own period, which would leak the target.
_LEAKAGE_COLUMNS = ("min", "max", "stddev", "sum_avg", "count")


def read_custom_csv(
    spark: SparkSession, path: str, base_dataset: Dataset
) -> tuple[Dataset, DataFrame]:
    """Read CSV files with a header; return ``base_dataset`` adapted to them and the typed rows.

    The target and a ``timestamp`` or ``ts`` column are required; timestamps without an offset are
    UTC. Missing categorical columns are skipped. Any other column becomes a feature if all of its
    non-null values are numeric or boolean. ``row_id`` is assigned by sorting on row content, so
    the train/test split does not depend on the order of rows, columns or files.
    """
    raw_df = read_csv_as_strings(spark, path).drop("row_id")
    timestamp_col = next(
        (name for name in _TIME_COLUMNS if name in raw_df.columns), None
    )
    if timestamp_col is None or base_dataset.target not in raw_df.columns:
        raise ValueError(
            f"{path} needs the columns timestamp and {base_dataset.target}"
        )
    leakage_cols = (
        (*base_dataset.leaking, *_LEAKAGE_COLUMNS) if base_dataset.leaking else ()
    )
    dataset = replace(
        base_dataset,
        categoricals=tuple(
            name for name in base_dataset.categoricals if name in raw_df.columns
        ),
        leaking=[name for name in leakage_cols if name != base_dataset.target],
    )
    text_cols = {timestamp_col, *dataset.categoricals, *_TEXT_COLUMNS}
    parsed_cols = {
        name: _parse_number(name) for name in raw_df.columns if name not in text_cols
    }
    invalid_counts = [
        F.count_if(F.isnotnull(name) & parsed.isNull())
        for name, parsed in parsed_cols.items()
    ]
    numeric_cols = {
        name: number_or_null(parsed)
        for (name, parsed), num_invalid in zip(
            parsed_cols.items(), raw_df.agg(*invalid_counts).first(), strict=True
        )
        if not num_invalid or name == dataset.target
    }
    sort_cols = sorted(raw_df.columns)
    numbered_df = with_row_number(raw_df.select(sort_cols), sort_cols)
    numbered_df = numbered_df.withColumnsRenamed({"seq": "row_id", timestamp_col: "ts"})
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        metadata_cols = {
            "ts": F.col("ts").try_cast("timestamp"),
            "dataset": F.lit(dataset.name),
        }
        return dataset, numbered_df.withColumns(numeric_cols | metadata_cols)


def _parse_number(name: str) -> Column:
    bool_as_double = F.when(F.lower(name) == "true", 1.0).when(
        F.lower(name) == "false", 0.0
    )
    return F.coalesce(F.col(name).try_cast("double"), bool_as_double)
