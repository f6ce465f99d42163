"""Aggregate a stream incrementally without using the state store.

A streaming aggregation that must include every late row can never evict a group. Instead, each
micro-batch is aggregated on its own and merged with the stored totals of the affected groups,
so the cost of a batch does not grow with the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.operators.joins import null_safe_join
from roomtide.operators.summaries import Summary
from roomtide.session import cached
from roomtide.sources.catalog import Warehouse
from roomtide.sources.keyed_table import KeyedTable
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.runner import StreamSchedule, launch

Transform = Callable[[DataFrame], DataFrame]


class TotalsTable:
    """A table of running aggregates over all rows that a stream has read.

    Each row stores its query ID in ``stream``. A query with a new checkpoint reprocesses its input
    from the start, so it overwrites the totals of other queries instead of adding to them.
    """

    def __init__(
        self, table: KeyedTable, summary: Summary, finalize: Transform
    ) -> None:
        self._table = table
        self._summary = summary
        self._finish = finalize
        empty_df = table.spark.range(0).select().to(summary.rows.schema.toNullable())
        table.create(self._merged(summary.partial(empty_df), "").schema)

    def add(self, partials: DataFrame, batch: MicroBatch) -> DataFrame:
        """Idempotently merge a micro-batch's partial aggregates and return the changed totals."""
        if not self._table.parts() and not self._table.has(batch):
            return self._table.upsert(self._merged(partials, batch.stream), batch)

        def filter_affected_groups(totals: DataFrame) -> DataFrame:
            key_columns = self._summary.key
            return null_safe_join(
                totals, partials.select(*key_columns), key_columns, "left_semi"
            )

        with cached(partials):
            stored = self._table.read_around(partials, filter_affected_groups)
            stored = stored.filter(F.col("stream") == batch.stream)
            if self._table.has(batch):
                return stored
            combined = partials.unionByName(stored.select(partials.columns))
            return self._table.upsert(self._merged(combined, batch.stream), batch)

    def _merged(self, partials: DataFrame, query_id: str) -> DataFrame:
        return self._finish(self._summary.merged(partials)).withColumn(
            "stream", F.lit(query_id)
        )


def start_totals_sink(
    name: str,
    summary: Summary,
    warehouse: Warehouse,
    schedule: StreamSchedule,
    finalize: Transform = lambda df: df,
) -> StreamingQuery:
    """Maintain a stream's running aggregates in the table ``name``; ``finalize`` may add columns."""
    totals = TotalsTable(warehouse.table(name), summary, finalize)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        totals.add(summary.partial(batch_df), batch)

    return launch(name, summary.rows, write_batch, schedule)
