"""Configuration of the three training datasets, and readers and writers for their exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.schemas import TABLE_SCHEMAS
from roomtide.sources.csv_files import replace_missing_with_null, read_csv, write_csv
from roomtide.sources.folder import Folder
from roomtide.sources.inputs import read_table


@dataclass(frozen=True)
class Dataset:
    """A dataset's source table, target, feature settings and model hyperparameters."""

    name: str
    title: str
    table: str
    target: str
    categoricals: tuple[str, ...]
    trees: int
    depth: int
    learning_rate: float
    seed: int = 42
    test_share: float = 0.2
    # Columns that describe the same period as the target and would cause target leakage.
    leaking: Sequence[str] = ()
    half_hourly: bool = False
    # The unit shown in the insights report; None for headcounts.
    unit: str | None = None

    def rows_in(self, export_df: DataFrame) -> DataFrame:
        """Return this dataset's rows of an export, with its name in the ``dataset`` column."""
        return _with_dataset_name(export_df, [self.name])


ENERGY = Dataset(
    name="energy",
    title="Energy Forecast",
    table="energy_raw",
    target="total_energy_kwh",
    categoricals=("building_id", "building_type", "activity_type"),
    trees=300,
    depth=8,
    learning_rate=0.05,
    unit="kWh",
)
CANTEEN = Dataset(
    name="canteen",
    title="Canteen Congestion",
    table="congestion_raw",
    target="avg_value",
    categoricals=(
        "building_id",
        "room_id",
        "room_type",
        "sensor_type",
        "activity_type",
    ),
    trees=200,
    depth=6,
    learning_rate=0.08,
    leaking=("min_value", "max_value", "stddev_value", "sum_avg", "sample_count"),
    half_hourly=True,
)
LIBRARY = replace(CANTEEN, name="library", title="Library Congestion")
DATASETS = (ENERGY, CANTEEN, LIBRARY)


def apply_dataset_overrides(overrides: Mapping[str, Any]) -> list[Dataset]:
    """Return the datasets with global (top-level) and per-dataset (by name) overrides applied."""
    dataset_names = {dataset.name for dataset in DATASETS}
    global_overrides = {
        key: value for key, value in overrides.items() if key not in dataset_names
    }
    return [
        replace(d, **{**global_overrides, **overrides.get(d.name, {})})
        for d in DATASETS
    ]


def write_csv_export(export_df: DataFrame, folder: str, dataset: Dataset) -> None:
    """Write a dataset's rows to ``<folder>/<name>.csv``, keeping all columns unchanged."""
    write_csv(
        dataset.rows_in(export_df).select(export_df.columns),
        f"{folder}/{dataset.name}.csv",
    )


def read_csv_export(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a dataset from ``<folder>/<name>.csv``, a CSV file or directory with headers."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[dataset.table])
    return dataset.rows_in(read_csv(spark, f"{folder}/{dataset.name}.csv", schema))


class Export(NamedTuple):
    """Rows of datasets with the same target and categoricals, identified by ``dataset``."""

    names: Sequence[str]
    target: str
    categoricals: Sequence[str]
    rows: DataFrame


def read_exports(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset]
) -> list[Export]:
    """Read each dataset from CSV if present, otherwise Parquet, with missing values as nulls.

    Datasets with the same table, target and categoricals share one scan.
    """
    exports, names_by_scan = [], {}
    for dataset in datasets:
        column_spec = (dataset.target, tuple(dataset.categoricals))
        if Folder(spark, folder).exists(f"{dataset.name}.csv"):
            exports.append(
                Export(
                    [dataset.name],
                    *column_spec,
                    read_csv_export(spark, folder, dataset),
                )
            )
        else:
            names_by_scan.setdefault((dataset.table, column_spec), []).append(
                dataset.name
            )
    for (table, column_spec), names in names_by_scan.items():
        df = _with_dataset_name(read_table(spark, folder, table), names)
        exports.append(Export(names, *column_spec, replace_missing_with_null(df)))
    return exports


def read_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a single dataset; see ``read_exports``."""
    return read_exports(spark, folder, [dataset])[0].rows


def _with_dataset_name(export_df: DataFrame, names: Sequence[str]) -> DataFrame:
    if "dataset" in export_df.columns:
        return export_df.filter(F.col("dataset").isin(*names))
    (name,) = names
    return export_df.withColumn("dataset", F.lit(name))
