"""Warehouse constraints. Parquet enforces none, so loads apply them and reports count violations."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.values import first_matching_label
from roomtide.operators.joins import union_all
from roomtide.schemas import EVENT_TYPES, ROOM_TYPES, SEVERITIES

CONSTRAINED_TABLES = (
    "rooms",
    "alerts",
    "academic_terms",
    "calendar_events",
    "public_holidays",
)

# Table -> foreign key column -> referenced entity. A venue is either a building or a room.
FOREIGN_KEYS = {
    "rooms": {"building_id": "building"},
    "alerts": {"room_id": "room"},
    "ml_predictions": {"room_id": "room"},
    "sensor_readings": {"room_id": "room", "building_id": "building"},
    "calendar_events": {"venue_ids": "venue"},
}


class ValidationRule(NamedTuple):
    """A table name and a predicate that is true for invalid rows. A null result counts as valid."""

    table: str
    broken: Column


def get_row_rules() -> dict[str, ValidationRule]:
    """Return the row-level validation rules, keyed by name."""
    return {
        "room_type": ValidationRule(
            "rooms", _is_null_or_not_in("room_type", ROOM_TYPES)
        ),
        "alert_severity": ValidationRule(
            "alerts", _is_null_or_not_in("severity", SEVERITIES)
        ),
        "alert_message": ValidationRule("alerts", F.col("message").isNull()),
        "alert_state": ValidationRule(
            "alerts", F.col("resolved") != F.col("resolved_at").isNotNull()
        ),
        "term_dates": ValidationRule(
            "academic_terms", F.col("start_date") >= F.col("end_date")
        ),
        "event_dates": ValidationRule(
            "calendar_events", F.col("start_date") > F.col("end_date")
        ),
        "event_factors": ValidationRule(
            "calendar_events",
            F.col("occupancy_factor_min") > F.col("occupancy_factor_max"),
        ),
        "event_type": ValidationRule(
            "calendar_events", _is_null_or_not_in("event_type", EVENT_TYPES)
        ),
    }


def first_violated_rule(*rule_names: str) -> Column:
    """Return the name of the first given rule that a row violates, or null if it passes all."""
    rules = get_row_rules()
    return first_matching_label((name, rules[name].broken) for name in rule_names)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` per rule. Each table is scanned once."""
    rules = {
        **get_row_rules(),
        "holiday_unique": ValidationRule("public_holidays", F.col("_shared")),
    }
    holidays = _with_duplicate_flag(
        tables["public_holidays"], ["holiday_id", "holiday_date"]
    )
    tables = {**tables, "public_holidays": holidays}

    def count_violations(table: str) -> DataFrame:
        rule_counts = [
            F.count_if(r.broken).alias(name)
            for name, r in rules.items()
            if r.table == table
        ]
        totals = tables[table].agg(F.count("*").alias("checked"), *rule_counts)
        return totals.unpivot("checked", None, "rule_name", "violations")

    return union_all(map(count_violations, CONSTRAINED_TABLES)).select(
        "rule_name", "checked", "violations"
    )


def find_dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values that have no parent row, with the number of referencing rows."""

    def select_referenced_ids(table: str, foreign_keys: Mapping[str, str]) -> DataFrame:
        df = tables[table]
        if "venue_ids" in foreign_keys:
            df = df.select(F.explode(F.array_distinct("venue_ids")).alias("venue_ids"))
        references = [
            F.struct(
                F.lit(f"{table}.{column}").alias("reference_name"),
                F.lit(kind).alias("kind"),
                F.col(column).alias("id"),
            )
            for column, kind in foreign_keys.items()
        ]
        return df.select(F.inline(F.array(*references)))

    def select_parent_ids(table: str, kind: str) -> DataFrame:
        kinds = F.explode(F.lit([kind, "venue"])).alias("kind")
        return tables[table].select(kinds, F.col(f"{kind}_id").alias("id"))

    parent_ids = select_parent_ids("buildings", "building").union(
        select_parent_ids("rooms", "room")
    )
    return (
        union_all(
            select_referenced_ids(table, foreign_keys)
            for table, foreign_keys in FOREIGN_KEYS.items()
        )
        .filter(F.col("id").isNotNull())
        .groupBy("reference_name", "kind", "id")
        .agg(F.count("*").alias("row_count"))
        .join(parent_ids, ["kind", "id"], "left_anti")
        .select("reference_name", F.col("id").alias("missing_id"), "row_count")
    )


def _is_null_or_not_in(column: str, allowed_values: Collection[str]) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed_values)


def _with_duplicate_flag(df: DataFrame, unique_columns: Collection[str]) -> DataFrame:
    """Add a ``_shared`` flag that is true if the row has a duplicate value in any given column."""
    flagged = df.withColumn("_shared", F.lit(False))
    for column in unique_columns:
        duplicates = df.groupBy(column).count().filter(F.col("count") > 1)
        is_duplicate = F.col("_shared") | F.col("count").isNotNull()
        flagged = (
            flagged.join(duplicates, column, "left")
            .withColumn("_shared", is_duplicate)
            .drop("count")
        )
    return flagged
