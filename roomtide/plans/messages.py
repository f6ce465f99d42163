"""Parse raw broker messages into typed sensor events. All functions also support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE, from_epoch_millis, period_start
from roomtide.functions.payloads import with_parsed_body
from roomtide.functions.values import first_matching_label
from roomtide.operators.joins import join_dimension
from roomtide.operators.summaries import Measure, Summary
from roomtide.schemas import (
    DEVICE_FORMAT,
    DEVICE_PAYLOAD_SCHEMA,
    SENSOR_PAYLOAD_SCHEMA,
    SENSOR_TOPICS,
)

# Log2 of the number of HyperLogLog buckets; 14 keeps the standard error below 1%.
HLL_LG_CONFIG_K = 14


def validate_sensor_messages(
    messages: DataFrame, topics: Sequence[str] = SENSOR_TOPICS, dated: bool = True
) -> DataFrame:
    """Return sensor messages with their parsed ``body`` and a rejection ``reason`` (null if valid).

    Set ``dated`` when the device clock supplies the event time. Only then must ``timestamp_ms``
    also be within the valid timestamp range.
    """
    timestamp_ms = F.col("body.timestamp_ms")
    reason = first_matching_label(
        [
            ("malformed", F.col("body").isNull()),
            ("no_room_id", F.col("body.room_id").isNull()),
            ("no_sensor_type", F.col("body.sensor_type").isNull()),
            ("no_value", F.col("body.value").isNull()),
            (
                "no_timestamp",
                (from_epoch_millis(timestamp_ms) if dated else timestamp_ms).isNull(),
            ),
        ]
    )
    sensor_messages_df = messages.filter(F.col("topic").isin(*topics))
    return with_parsed_body(sensor_messages_df, SENSOR_PAYLOAD_SCHEMA).withColumn(
        "reason", reason
    )


def parse_sensor_events(
    messages: DataFrame,
    topics: Sequence[str] = SENSOR_TOPICS,
    keep: Sequence[str] = (),
    dated: bool = True,
) -> DataFrame:
    """Return one typed event per valid message. ``keep`` lists message columns to pass through."""
    return (
        validate_sensor_messages(messages, topics, dated)
        .filter(F.col("reason").isNull())
        .select(
            "message_id",
            "body.sensor_id",
            "body.building_id",
            "body.floor",
            "body.room_id",
            "body.sensor_type",
            F.col("body.value").alias("raw_value"),
            "body.unit",
            from_epoch_millis(F.col("body.timestamp_ms")).alias("ts"),
            "body.quality",
            *keep,
        )
    )


def dead_letters(
    messages: DataFrame, topics: Sequence[str] = SENSOR_TOPICS
) -> DataFrame:
    """Return exactly the messages that ``parse_sensor_events`` rejects, each with its reason."""
    rejected_df = validate_sensor_messages(messages, topics).filter(
        F.col("reason").isNotNull()
    )
    return rejected_df.select("message_id", "topic", "received_at", "reason", "payload")


def device_messages(
    messages: DataFrame, topics: Sequence[str] = SENSOR_TOPICS
) -> DataFrame:
    """Map camelCase device messages to the common event columns.

    ``refusal`` holds the rejection reason, or null if the message is valid.
    """
    # Device messages are rare, so pre-filter before parsing. A matching payload contains the
    # literal format name unless it uses Unicode escapes.
    format_name = DEVICE_FORMAT.partition("/")[0]
    is_candidate = F.col("payload").contains(format_name) | F.col("payload").contains(
        "\\u"
    )
    parsed_df = with_parsed_body(
        messages.filter(F.col("topic").isin(*topics) & is_candidate),
        DEVICE_PAYLOAD_SCHEMA,
    )
    ts = from_epoch_millis(F.col("body.ts"))
    has_missing_field = (
        F.isnull("body.roomId")
        | F.isnull("body.type")
        | F.isnull("body.value")
        | ts.isNull()
    )
    rejection_reason = first_matching_label(
        [
            ("device_error", F.col("body.error").isNotNull()),
            ("missing_field", has_missing_field),
        ]
    )
    return parsed_df.filter(F.col("body.schema") == DEVICE_FORMAT).select(
        "message_id",
        F.col("body.readingId").alias("reading_id"),
        F.col("body.nodeId").alias("sensor_id"),
        F.col("body.buildingId").alias("building_id"),
        F.col("body.roomId").alias("room_id"),
        F.col("body.type").alias("sensor_type"),
        F.col("body.value").alias("raw_value"),
        "body.unit",
        ts.alias("ts"),
        rejection_reason.alias("refusal"),
    )


def with_room_details(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``room_type`` and ``room_known``, and fill a null ``building_id`` from ``rooms``."""
    room_details_df = rooms.select(
        "room_id", F.col("building_id").alias("_room_building"), "room_type"
    )
    return (
        join_dimension(events, room_details_df, "room_id", spread_by="message_id")
        .withColumn("building_id", F.coalesce("building_id", "_room_building"))
        .withColumn("room_known", F.col("_room_building").isNotNull())
        .drop("_room_building")
    )


def summarize_ingest_counts(
    messages: DataFrame,
    topics: Sequence[str] = SENSOR_TOPICS,
    period: timedelta = MINUTE,
) -> Summary:
    """Summarize received, accepted and dropped counts and max delay per topic partition and period."""
    validated_df = validate_sensor_messages(messages, topics, dated=False)
    is_valid = F.col("reason").isNull()
    delay_ms = F.try_subtract(F.unix_millis("received_at"), F.col("body.timestamp_ms"))
    return Summary(
        validated_df.select(
            "topic",
            "topic_partition",
            period_start("received_at", period).alias("minute_start"),
            is_valid.alias("is_event"),
            F.when(is_valid, delay_ms).alias("delay_ms"),
        ),
        ["topic", "topic_partition", "minute_start"],
        {
            "received": Measure(F.count("*"), F.sum),
            "accepted": Measure(F.count_if("is_event"), F.sum),
            "dropped": Measure(F.count_if(~F.col("is_event")), F.sum),
            "max_delay_ms": Measure(F.max("delay_ms"), F.max),
        },
        {},
    )


def active_sensors(
    messages: DataFrame,
    topics: Sequence[str] = SENSOR_TOPICS,
    period: timedelta = 15 * MINUTE,
) -> Summary:
    """Estimate distinct sensor and room counts per sensor type and arrival period.

    Each group stores two fixed-size HyperLogLog sketches, regardless of sensor cardinality.
    """

    def build_hll_measure(col_name: str) -> Measure:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed_value = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return Measure(F.hll_sketch_agg(hashed_value, HLL_LG_CONFIG_K), F.hll_union_agg)

    events_df = parse_sensor_events(messages, topics, keep=["received_at"], dated=False)
    period_start_col = period_start("received_at", period).alias("period_start")
    return Summary(
        events_df.select("sensor_type", period_start_col, "sensor_id", "room_id"),
        ["sensor_type", "period_start"],
        {
            "event_count": Measure(F.count("*"), F.sum),
            "sensors": build_hll_measure("sensor_id"),
            "rooms": build_hll_measure("room_id"),
        },
        {
            "sensor_count": F.hll_sketch_estimate("sensors"),
            "room_count": F.hll_sketch_estimate("rooms"),
        },
    )
