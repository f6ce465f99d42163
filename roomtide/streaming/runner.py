"""Run streaming queries that write micro-batches to tables and outboxes exactly once."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import format_interval
from roomtide.session import cached, configured, get_stream_settings
from roomtide.sources.catalog import Warehouse
from roomtide.sources.outbox import MicroBatch

log = logging.getLogger(__name__)

# Fetching query progress is slow, and Spark retains it for the last 100 batches.
_POLL_INTERVAL_SECONDS = 20


@dataclass(frozen=True)
class StreamSchedule:
    """Checkpoint location and trigger settings for streaming queries.

    Without ``every``, a query processes the available data and stops. When restarted with the
    same ``checkpoint`` folder, it resumes where it stopped. ``counts_state`` tracks the number of
    state rows for progress reports, at the cost of an extra lookup per row written or evicted.
    """

    checkpoint: str
    every: timedelta | None = None
    counts_state: bool = True


def start(
    name: str,
    rows: DataFrame,
    write: Callable[[DataFrame, MicroBatch], object],
    schedule: StreamSchedule,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each non-empty micro-batch to ``write``, materialized and cached."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            # Counting also commits the state of every partition, even if a sink skips the batch.
            if row_count := batch_df.count():
                write(batch_df, batch)
                log.info("%s: batch %d had %d rows", name, batch.number, row_count)

    return launch(name, rows, process_batch, schedule, mode)


def start_table_sink(
    name: str, rows: DataFrame, warehouse: Warehouse, schedule: StreamSchedule
) -> StreamingQuery:
    """Upsert the results of a watermarked streaming aggregation into the table ``name``."""
    table = warehouse.table(name)
    table.create(rows.schema)
    return start(name, rows, table.upsert, schedule)


def start_outbox_sink(
    name: str, rows: DataFrame, warehouse: Warehouse, schedule: StreamSchedule
) -> StreamingQuery:
    """Append each new or changed row of a stream to the outbox ``name``."""
    outbox = warehouse.outbox(name)
    outbox.create(rows.schema)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not outbox.publish(batch_df, batch):
            # Already published before a restart. The batch must still run to commit its state.
            batch_df.count()

    return launch(name, rows, process_batch, schedule)


def require_no_dropped_rows(query: StreamingQuery) -> None:
    """Raise if the query's watermark has dropped rows, which Spark does silently."""
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
        raise RuntimeError(
            f"{dropped_count} rows came behind the watermark: the input is out of order"
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            next_poll_time = time.monotonic() + _POLL_INTERVAL_SECONDS
            while running and time.monotonic() < next_poll_time:
                running = [query for query in running if not query.awaitTermination(1)]
            for query in queries:
                require_no_dropped_rows(query)
    finally:
        for query in queries:
            query.stop()


def drain_and_stop(*queries: StreamingQuery) -> None:
    """Process all available input of long-running queries, in the order given, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def launch(
    name: str,
    rows: DataFrame,
    handle: Callable[[DataFrame, MicroBatch], None],
    schedule: StreamSchedule,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle`` without materializing it."""
    spark = rows.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it only changes with a new checkpoint.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Streaming disables adaptive query execution, but the handler runs batch plans.
        with configured(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handle(batch_df, MicroBatch(query_id, batch_id))

    writer = rows.writeStream.outputMode(mode).foreachBatch(on_batch)
    if schedule.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(schedule.every))
    settings = get_stream_settings(spark)
    if not schedule.counts_state:
        settings["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = (
            "false"
        )
    with configured(spark, settings):
        return writer.start(checkpointLocation=f"{schedule.checkpoint}/{name}")
