"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.queries import sql_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Leading and trailing  space \n",
    "no break  wide \u0085next   line\x1cseparator \x00nul\x00",
    "Ünïcödé İstanbul ΟΔΟΣ é ́x 漢字 😀😀 👩‍👩‍👧",
    "it's I'LL 'd 12345 3.14 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "x" * 3000,
]

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    "kept n_words size copies count version document spans draw weight rate target start "
    "component_id failed_rules whole col bucket shard payload content known secrets scores"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words with few repeated n-grams. Every fourth word is the stop word "the"."""
    return [
        (
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
            if n % 4
            else "the"
        )
        for n in range(count)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding ``COLLIDING_COLUMNS``."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [F.lit("theirs").alias(name) for name in COLLIDING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def assert_columns_untouched(result: DataFrame, input_df: DataFrame) -> None:
    assert result.dtypes == input_df.dtypes
    assert {
        value for row in result.select(COLLIDING_COLUMNS).collect() for value in row
    } == {"theirs"}


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the package's SQL files in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_definition(name)).to_arrow_table()
