"""Queries over buildings and rooms, and data quality checks for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.plans import directory, quality
from roomtide.queries.common import create_run_warehouse
from roomtide.sources.inputs import (
    read_table,
    read_tables,
    create_report_df,
    read_tables_by_name,
)
from roomtide.warehouse import master_data


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the master data into an empty warehouse twice and report row counts for each run."""
    warehouse = create_run_warehouse(spark)
    inputs = read_tables_by_name(spark, folder, master_data.MASTER_TABLES)
    load_stats = [
        (run_no, *counts)
        for run_no in (1, 2)
        for counts in master_data.load(warehouse, inputs)
    ]
    schema = """
        run_no int, table_name string,
        offered bigint, rejected bigint, inserted bigint, skipped bigint, stored bigint"""
    return create_report_df(spark, load_stats, schema)


def unknown_room_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Register unknown rooms seen in messages; return all rooms with an ``inserted`` flag."""
    warehouse = create_run_warehouse(
        spark, **read_tables_by_name(spark, folder, ["rooms", "buildings"])
    )
    existing_df = warehouse.table("rooms").read().withColumn("inserted", F.lit(False))
    messages_df = read_table(spark, folder, "broker_messages")
    inserted_df = master_data.register_reporting_rooms(warehouse, messages_df)
    return existing_df.unionByName(
        inserted_df.withColumn("inserted", F.lit(True))
    ).drop("created_at")


def building_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete buildings as requested by admins and report the dependent rows removed."""
    table_names = ["buildings", "rooms", "alerts", "ml_predictions"]
    warehouse = create_run_warehouse(
        spark, **read_tables_by_name(spark, folder, table_names)
    )
    return master_data.delete_buildings(
        warehouse, read_table(spark, folder, "user_requests")
    )


def building_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List all buildings by name, each with a sorted list of its rooms."""
    return directory.list_buildings(*read_tables(spark, folder, "buildings", "rooms"))


def room_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List all rooms with their sensors, ordered by building, floor and name."""
    return directory.list_rooms(read_table(spark, folder, "rooms"))


def entity_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve all logged lookups of buildings, rooms and alerts by ID."""
    tables = read_tables(spark, folder, "user_requests", "buildings", "rooms", "alerts")
    return directory.resolve_lookups(*tables)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each warehouse table as a sanity check after setup."""
    return quality.count_table_rows(
        read_tables_by_name(spark, folder, master_data.DECLARED_TABLES)
    )


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each value, ordering and uniqueness constraint."""
    return quality.count_constraint_violations(
        read_tables_by_name(spark, folder, quality.CONSTRAINED_TABLES)
    )


def referential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return dangling room and building references, with the row count for each."""
    tables = read_tables_by_name(spark, folder, ["buildings", *quality.FOREIGN_KEYS])
    return quality.find_dangling_references(tables)
