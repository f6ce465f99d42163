"""Replay a message log as a stream in arrival order.

Log files can overlap in time, for example when the log is stored by topic partition. Reading a
few files at a time would put rows behind the watermark; reading them all at once would prevent
state eviction until the end. New messages are therefore first range-partitioned into files by
arrival time, and those files are read in order, about one period per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE, period_index
from roomtide.sources.inputs import read_table_stream
from roomtide.sources.outbox import MicroBatch, Outbox
from roomtide.streaming.runner import StreamSchedule, launch, await_queries

REPLAY_PERIOD = 45 * MINUTE


class OrderedLog:
    """Exposes the given topics of ``broker_messages`` as ``messages``, a stream in arrival order.

    ``sorter`` is the query that sorts them. With a run-once schedule, it finishes before the
    constructor returns; otherwise it keeps running and should be awaited along with its consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        topics: Sequence[str],
        schedule: StreamSchedule,
        name: str,
        period: timedelta = REPLAY_PERIOD,
    ) -> None:
        log_df = read_table_stream(spark, input_dir, "broker_messages").filter(
            F.col("topic").isin(*topics)
        )
        staging_outbox = Outbox(spark, f"{schedule.checkpoint}/{name}_sorted")
        staging_outbox.create(log_df.schema)
        files_per_period = spark.sparkContext.defaultParallelism

        def stage_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            if (
                num_periods := batch_df.select(period_index("received_at", period))
                .distinct()
                .count()
            ):
                num_files = num_periods * files_per_period
                partitioned_df = batch_df.repartitionByRange(
                    num_files, "received_at", "message_id"
                )
                staging_outbox.publish(partitioned_df, batch, in_order=True)

        self.sorter = launch(f"{name}_sorter", log_df, stage_batch, schedule)
        if schedule.every is None:
            await_queries(self.sorter)
        self.messages = staging_outbox.follow(files_per_period).select(log_df.columns)
