"""Stage intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.session import configured, new_run_folder
from roomtide.sources.folder import Folder

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_WRITE_SETTINGS = {
    # Upstream shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: each text batch is copied several times in transit to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet directory and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with configured(spark, _WRITE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, job: str) -> DataFrame:
    """Materialize the rows in a table that outlives the job, since a returned result reads it."""
    return stored(rows, new_run_folder(rows.sparkSession, job))


class ScratchTables:
    """Context manager for a job's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._folder = Folder(spark, new_run_folder(spark, job))
        self._tables = 0

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows in a temporary table, truncating their lineage."""
        self._tables += 1
        return stored(rows, self._folder.path(f"table-{self._tables}"))

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove("")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table of string and numeric columns is small enough.

    Above ``MAX_BROADCAST_BYTES``, joins shuffle it and adaptive query execution handles the skew.
    """
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_columns)) + 8 * len(
        table.columns
    )
    estimated_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table
