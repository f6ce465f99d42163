"""Tests for write parallelism and read pruning within a micro-batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomtide.sources.keyed_table import KeyedTable
from roomtide.streaming.runner import launch, await_queries
from tests.rows import time_at, values


def test_large_single_day_batch_is_written_by_multiple_tasks(spark, tmp_path, schedule):
    text_col = F.sha2(F.col("id").cast("string"), 512)
    df = spark.range(0, 120_000, 1, 4).withColumns(
        {"ts": F.lit(time_at()), "text": text_col}
    )
    df.write.parquet(f"{tmp_path}/rows")
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], "ts")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/rows")
    await_queries(launch("rows", stream_df, table.upsert, schedule))
    (file_count,) = table.files_per_day().values()
    assert file_count > 1 and table.read().count() == 120_000


def test_reads_only_latest_versions_of_requested_keys(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], "ts")
    df = spark.range(4).withColumn("ts", F.lit(time_at()))
    table.upsert(df.withColumn("version", F.lit(1)))
    table.upsert(df.filter("id >= 2").withColumn("version", F.lit(2)))
    result_df = table.read_around(
        df, lambda stored_df: stored_df.filter("id IN (1, 2)")
    )
    assert values(result_df, "id", "version") == [(1, 1), (2, 2)]
