"""Reject late and future-dated events and deduplicate retries, with bounded state.

Each event time is compared with the event's own arrival time, not with the stream's progress. The
result therefore doesn't depend on batch sizes, and one device with clock skew cannot advance the
watermark past other devices' events. Messages must be read in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE, format_interval, micros, shift_timestamp
from roomtide.functions.values import first_matching_label
from roomtide.plans.messages import parse_sensor_events
from roomtide.schemas import SENSOR_TOPICS

LATENESS_TOLERANCE = 10 * MINUTE
# How far one topic partition may be read ahead of another.
PARTITION_DRIFT = MINUTE


def get_on_time_events(
    messages: DataFrame,
    topics: Sequence[str] = SENSOR_TOPICS,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> DataFrame:
    """Return watermarked events within ``tolerance`` of their arrival, deduplicated by payload.

    An event that is ahead by the full tolerance can be followed by one that is equally late.
    The watermark delay covers both, so old window and deduplication state expires without any
    event being dropped.
    """
    events = (
        parse_sensor_events(messages, topics, keep=["received_at", "payload"])
        .filter(_rejection_reason(tolerance).isNull())
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
        .select(
            "message_id",
            "ts",
            "room_id",
            "building_id",
            "sensor_type",
            "raw_value",
            "digest",
        )
    )
    return (
        _deduplicate_within_partitions(events)
        .withWatermark("ts", format_interval(2 * tolerance + PARTITION_DRIFT))
        .dropDuplicates(["digest", "ts"])
        .drop("digest")
    )


def get_rejected_events(
    messages: DataFrame,
    topics: Sequence[str] = SENSOR_TOPICS,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> DataFrame:
    """Return the events outside ``tolerance``, with a ``reason`` of ``late`` or ``ahead``."""
    candidates = messages.filter(~_plainly_punctual(tolerance))
    events = parse_sensor_events(candidates, topics, keep=["received_at"])
    return events.withColumn("reason", _rejection_reason(tolerance)).filter(
        F.col("reason").isNotNull()
    )


def _plainly_punctual(tolerance: timedelta) -> Column:
    """Return whether a message can be proven on time without parsing its JSON.

    If the payload has no Unicode escapes and the timestamp key occurs exactly once, followed by
    digits, those digits are the only possible event time.
    """
    payload = F.col("payload")
    timestamp_key = '"timestamp_ms"'
    suffix = F.substring_index(payload, timestamp_key, -1)
    surrounding_bytes = F.octet_length(
        F.substring_index(payload, timestamp_key, 1)
    ) + F.octet_length(suffix)
    has_unique_key = (
        surrounding_bytes + len(timestamp_key) == F.octet_length(payload)
    ) & ~payload.contains("\\u")
    millis = F.regexp_substr(suffix, F.lit("(?<=^:|^: )[0-9]{1,15}(?=[,} ])")).cast(
        "long"
    )
    delay = F.try_subtract(F.unix_micros("received_at"), millis * 1000)
    is_on_time = delay.between(-micros(tolerance), micros(tolerance))
    return F.coalesce(has_unique_key & is_on_time, F.lit(False))


def _rejection_reason(tolerance: timedelta) -> Column:
    is_late = F.col("ts") < shift_timestamp("received_at", -tolerance)
    is_ahead = F.col("ts") > shift_timestamp("received_at", tolerance)
    return first_matching_label([("late", is_late), ("ahead", is_ahead)])


def _deduplicate_within_partitions(events: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition, without a shuffle.

    Streaming deduplication has no map-side step before its shuffle, so without this a retry storm
    for one message would send every copy to a single task.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return events.mapInArrow(deduplicate_batches, events.schema)
