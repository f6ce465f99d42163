"""Enrich the event stream from a room registry that grows while the stream runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomtide.plans.messages import parse_sensor_events
from roomtide.schemas import SENSOR_TOPICS
from roomtide.sources.catalog import Warehouse
from roomtide.sources.outbox import MicroBatch
from roomtide.streaming.runner import StreamSchedule, start
from roomtide.warehouse.master_data import derive_room_candidates


def start_room_registration(
    messages: DataFrame,
    warehouse: Warehouse,
    schedule: StreamSchedule,
    topics: Sequence[str] = SENSOR_TOPICS,
) -> StreamingQuery:
    """Register unknown rooms and publish enriched events to the outbox ``placed_events``.

    Messages must be in arrival order. A new room is stored with the time of the event that
    registered it and applies only to later events, so the output is unaffected by batch size or
    replays. The rooms table is reloaded for every batch.
    """
    rooms_table = warehouse.table("rooms")
    outbox = warehouse.outbox("placed_events")
    rooms_table.create(StructType.fromDDL("registered_at timestamp"))
    events = parse_sensor_events(messages, topics, keep=["received_at"])
    events = events.drop("sensor_id", "unit", "quality")
    outbox.create(_enrich_with_room_registry(events, rooms_table.read()).schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        candidates = derive_room_candidates(
            batch_df, warehouse.table("buildings").read()
        )
        if not rooms_table.without(candidates, rooms_table.read()).isEmpty():
            rooms_table.insert_absent(candidates)
        outbox.publish(_enrich_with_room_registry(batch_df, rooms_table.read()), batch)

    return start("room_register", events, write_batch, schedule)


def _enrich_with_room_registry(events: DataFrame, rooms: DataFrame) -> DataFrame:
    registry = rooms.selectExpr(
        "room_id AS entry", "building_id AS home", "room_type", "registered_at"
    )
    valid_from = F.col("registered_at")
    join_condition = (F.col("room_id") == F.col("entry")) & (
        valid_from.isNull() | (valid_from < F.col("received_at"))
    )
    room_source = (
        F.when(F.isnull("entry"), "unknown")
        .when(valid_from.isNull(), "initial")
        .otherwise("added")
    )
    return events.join(registry, join_condition, "left").select(
        "message_id",
        "ts",
        "room_id",
        F.coalesce("building_id", "home").alias("building_id"),
        "sensor_type",
        "raw_value",
        "room_type",
        room_source.alias("room_source"),
        "registered_at",
    )
