"""Readers for input tables at ``<folder>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.schemas import TABLE_SCHEMAS
from roomtide.sources.catalog import TABLE_LAYOUTS, Warehouse


def is_warehouse_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``folder`` is a warehouse that contains this table."""
    return name in TABLE_LAYOUTS and Warehouse(spark, folder).table(name).exists()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or the warehouse table if one exists."""
    if is_warehouse_table(spark, folder, name):
        return Warehouse(spark, folder).table(name).read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first.

    Row order is not guaranteed; jobs that depend on it should use an ``OrderedLog``.
    """
    if is_warehouse_table(spark, folder, name):
        raise ValueError(
            f"{name} in {folder} is a warehouse table, whose rows change; follow it"
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows of precomputed metrics and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
