"""Loading, extending and deleting the master data: buildings, rooms, terms and holidays."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.operators.joins import union_all
from roomtide.operators.latest import top_n_per_key
from roomtide.plans.messages import parse_sensor_events
from roomtide.plans.quality import first_violated_rule
from roomtide.schemas import ROOM_DEFAULTS, TABLE_SCHEMAS
from roomtide.session import run_in_parallel
from roomtide.sources.catalog import TABLE_LAYOUTS, Warehouse

log = logging.getLogger(__name__)

DECLARED_TABLES = tuple(name for name in TABLE_LAYOUTS if name in TABLE_SCHEMAS)
MASTER_TABLES = ("buildings", "rooms", "academic_terms", "public_holidays")
# Tables within a group load sequentially; the groups are independent of each other.
_LOAD_ORDER = (("buildings", "rooms"), ("academic_terms",), ("public_holidays",))
_LOAD_RULES = {"rooms": ["room_type"], "academic_terms": ["term_dates"]}


class TableLoadCounts(NamedTuple):
    """Input row counts by outcome for one table load, and the table's final row count."""

    table_name: str
    offered: int
    rejected: int
    inserted: int
    skipped: int
    stored: int


def create_tables(warehouse: Warehouse) -> None:
    """Create each table with a declared schema if it does not already exist."""
    for name in DECLARED_TABLES:
        warehouse.table(name).create(StructType.fromDDL(TABLE_SCHEMAS[name]))


def load(
    warehouse: Warehouse, inputs: Mapping[str, DataFrame]
) -> list[TableLoadCounts]:
    """Insert valid rows with new keys into ``MASTER_TABLES`` and quarantine invalid rows.

    Existing rows are never updated, so the load is idempotent. Raises if a table's final row
    count does not match the expected count.
    """
    create_tables(warehouse)

    def load_in_order(names: tuple[str, ...]) -> list[TableLoadCounts]:
        return [_load_table(warehouse, name, inputs[name]) for name in names]

    results = run_in_parallel(
        warehouse.spark, *[partial(load_in_order, group) for group in _LOAD_ORDER]
    )
    return [counts for group_counts in results for counts in group_counts]


def derive_room_candidates(events: DataFrame, buildings: DataFrame) -> DataFrame:
    """Derive a candidate ``rooms`` record for each room referenced in ``events``.

    The earliest event with a floor and a known building determines the room's location and
    ``registered_at``. The remaining attributes use default values.
    """
    candidates = (
        events.filter(F.col("floor").isNotNull())
        .groupBy("room_id", "building_id")
        .agg(F.min(F.struct("received_at", "message_id", "floor")).alias("offer"))
        .join(buildings, "building_id", "left_semi")
    )
    return top_n_per_key(candidates, ["room_id"], ["offer"]).select(
        "room_id",
        F.col("room_id").alias("name"),
        "building_id",
        "offer.floor",
        *[F.lit(value).alias(name) for name, value in ROOM_DEFAULTS.items()],
        F.current_timestamp().alias("created_at"),
        F.col("offer.received_at").alias("registered_at"),
    )


def register_reporting_rooms(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Insert the unregistered room candidates found in a message log and return them."""
    events = parse_sensor_events(messages, keep=["received_at"], dated=False)
    candidates = derive_room_candidates(events, warehouse.table("buildings").read())
    return warehouse.table("rooms").insert_absent(candidates)


def delete_buildings(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the buildings in admin requests, cascading to their rooms, alerts and predictions.

    Audit records are written to ``deleted_buildings`` first, and returned. Child rows are deleted
    before their parents, so an interrupted run leaves no orphans and a rerun completes the delete.
    Only partitions that contain deleted rows are rewritten.
    """
    is_admin_delete = (F.col("request_type") == "delete.building") & (
        F.col("user_role") == "admin"
    )
    targets = (
        requests.filter(is_admin_delete)
        .select(F.col("target_id").alias("building_id"))
        .distinct()
    )
    buildings = (
        warehouse.table("buildings").read().join(targets, "building_id", "left_semi")
    )
    rooms = warehouse.table("rooms").read().join(buildings, "building_id", "left_semi")
    rooms = rooms.select("room_id", "building_id")

    def count_per_target_room(table: str, count_column: str) -> DataFrame:
        per_room = (
            warehouse.table(table)
            .read()
            .groupBy("room_id")
            .agg(F.count("*").alias(count_column))
        )
        return per_room.join(rooms, "room_id")

    def delete(table: str, keys_to_delete: DataFrame, join_key: str) -> None:
        warehouse.table(table).update(
            lambda df: df.join(keys_to_delete, join_key, "left_anti"),
            lambda df: df.join(keys_to_delete, join_key, "left_semi"),
        )

    count_columns = ["rooms_deleted", "alerts_deleted", "predictions_deleted"]
    deletions = union_all(
        [
            buildings.select("building_id", "name"),
            rooms.withColumn("rooms_deleted", F.lit(1)),
            count_per_target_room("alerts", "alerts_deleted"),
            count_per_target_room("ml_predictions", "predictions_deleted"),
        ]
    )
    audit_table = warehouse.table("deleted_buildings")
    audit_table.insert_absent(
        deletions.groupBy("building_id")
        .agg(
            F.max("name").alias("name"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .fillna(0, count_columns)
    )
    run_in_parallel(
        warehouse.spark,
        lambda: delete("alerts", rooms, "room_id"),
        lambda: delete("ml_predictions", rooms, "room_id"),
    )
    delete("rooms", buildings, "building_id")
    delete("buildings", targets, "building_id")
    return audit_table.read().join(targets, "building_id", "left_semi")


def _load_table(warehouse: Warehouse, name: str, df: DataFrame) -> TableLoadCounts:
    table = warehouse.table(name)
    checked_df = _with_rejection_reason(warehouse, name, df)
    valid_df = checked_df.filter(F.col("reason").isNull()).drop("reason")
    existing_df = table.read()
    if name in _LOAD_RULES:
        warehouse.quarantine(name, checked_df.filter(F.col("reason").isNotNull()))
    inserted_df = table.insert_absent(valid_df)

    flags_df = union_all(
        [
            checked_df.select(
                F.lit(1).alias("offered"), F.col("reason").alias("rejected")
            ),
            inserted_df.select(F.lit(1).alias("inserted")),
            existing_df.select(F.lit(1).alias("before")),
            table.read().select(F.lit(1).alias("stored")),
        ]
    )
    totals = flags_df.agg(
        *[F.count(column).alias(column) for column in flags_df.columns]
    ).first()
    if totals.stored != totals.before + totals.inserted:
        raise RuntimeError(
            f"{name} holds {totals.stored} rows, not {totals.before} + {totals.inserted}"
        )
    skipped = totals.offered - totals.rejected - totals.inserted
    counts = TableLoadCounts(
        name, totals.offered, totals.rejected, totals.inserted, skipped, totals.stored
    )
    log.info("%s", counts)
    return counts


def _with_rejection_reason(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's rejection reason, or null if the row is valid."""
    reason = first_violated_rule(*_LOAD_RULES.get(name, []))
    if name != "rooms":
        return df.withColumn("reason", reason)
    buildings = (
        warehouse.table("buildings")
        .read()
        .select("building_id", F.lit(True).alias("known"))
    )
    reason = F.when(F.col("known").isNull(), "unknown_building").otherwise(reason)
    return df.join(buildings, "building_id", "left").select(
        *df.columns, reason.alias("reason")
    )
