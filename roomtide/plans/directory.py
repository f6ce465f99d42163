"""Listings and lookups of buildings, rooms and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.operators.joins import union_all
from roomtide.operators.ordering import with_row_number


def list_buildings(buildings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return all buildings, numbered by name, each with its room ids sorted by floor and name."""
    sorted_rooms = F.sort_array(F.collect_list(F.struct("floor", "name", "room_id")))
    building_rooms_df = rooms.groupBy("building_id").agg(
        sorted_rooms["room_id"].alias("room_ids")
    )
    listing_df = buildings.select("building_id", "name", "floors", "address")
    room_ids = F.coalesce("room_ids", F.array())
    return (
        with_row_number(listing_df, ["name", "building_id"])
        .join(building_rooms_df, "building_id", "left")
        .select(
            "seq",
            *listing_df.columns,
            F.size(room_ids).cast("bigint").alias("room_count"),
            room_ids.alias("room_ids"),
        )
    )


def list_rooms(rooms: DataFrame) -> DataFrame:
    """Return all rooms, numbered by building, floor and name, with their declared sensors."""
    listing_df = rooms.select(
        "room_id",
        "name",
        "building_id",
        "floor",
        "capacity",
        "room_type",
        "sensors",
        F.coalesce(F.array_size("sensors"), F.lit(0)).alias("sensor_count"),
    )
    numbered_df = with_row_number(
        listing_df, ["building_id", "floor", "name", "room_id"]
    )
    return numbered_df.select("seq", *listing_df.columns)


def resolve_lookups(
    requests: DataFrame, buildings: DataFrame, rooms: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Resolve each lookup request by id, returning ``found``, ``label`` and ``parent_id``.

    Alert ids are UUIDs and match case-insensitively; building and room ids match exactly.
    """

    def select_entities(
        request_type: str, df: DataFrame, id_col: str, label_col: str, parent_id: Column
    ) -> DataFrame:
        return df.select(
            F.lit(request_type).alias("request_type"),
            F.col(id_col).alias("entity_id"),
            F.lit(True).alias("found"),
            F.col(label_col).alias("label"),
            parent_id.alias("parent_id"),
        )

    sources = {
        "get.building": (buildings, "building_id", "name", F.lit(None).cast("string")),
        "get.room": (rooms, "room_id", "name", F.col("building_id")),
        "get.alert": (alerts, "alert_id", "message", F.col("room_id")),
    }
    entities_df = union_all(
        select_entities(request_type, *source)
        for request_type, source in sources.items()
    )
    lookups_df = requests.filter(F.col("request_type").isin(*sources))
    lookups_df = lookups_df.select("request_id", "request_type", "target_id").distinct()
    is_alert_lookup = F.col("request_type") == "get.alert"
    entity_id = F.when(is_alert_lookup, F.lower("target_id")).otherwise(
        F.col("target_id")
    )
    return (
        lookups_df.withColumn("entity_id", entity_id)
        .join(entities_df, ["request_type", "entity_id"], "left")
        .select(
            *lookups_df.columns,
            F.col("found").isNotNull().alias("found"),
            "label",
            "parent_id",
        )
    )
