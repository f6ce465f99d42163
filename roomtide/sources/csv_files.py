"""CSV readers and writers that round-trip quotes, line breaks, whitespace and timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roomtide.functions.clock import ISO_FORMAT
from roomtide.functions.values import number_or_null, text_or_null

# A file with multiline values is not splittable on read, so keep files small.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with a header, ISO 8601 timestamps and empty null fields."""
    df.write.options(
        **_CSV_OPTIONS,
        timeZone="UTC",
        timestampFormat=ISO_FORMAT,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path)


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files as string columns. The header must match ``columns`` if given.

    All missing-value tokens become null; Spark's reader supports only one. Dots in column names
    become underscores. Large files are read in parallel unless a value contains a line break.
    """
    open_quote_df = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=not open_quote_df.isEmpty(), enforceSchema=False
    )
    if columns:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in columns])
        )
    raw_df = reader.csv(path)
    raw_df = raw_df.toDF(*[name.replace(".", "_") for name in raw_df.columns])
    return raw_df.select(
        [text_or_null(F.col(name)).alias(name) for name in raw_df.columns]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read with ``read_csv_as_strings`` and cast to ``schema``. Failed casts become null."""
    typed_cols = [F.col(field.name).try_cast(field.dataType) for field in schema]
    return read_csv_as_strings(spark, path, schema.names).select(typed_cols)


def replace_missing_with_null(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens and NaN with null in an already typed export."""
    cleaners = {StringType(): text_or_null, DoubleType(): number_or_null}
    return df.withColumns(
        {
            field.name: cleaners[field.dataType](F.col(field.name))
            for field in df.schema
            if field.dataType in cleaners
        }
    )
