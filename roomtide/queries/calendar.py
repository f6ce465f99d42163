"""Queries over academic terms, calendar events and public holidays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtide.plans import attendance, calendar
from roomtide.queries.common import create_run_warehouse
from roomtide.sources.inputs import read_table, read_tables
from roomtide.warehouse.calendar import load_events
from roomtide.warehouse.views import export_congestion

# Default date ranges for the queries, as (first day, last day).
ACADEMIC_YEAR = (date(2025, 9, 1), date(2026, 8, 31))
WEEK = (date(2026, 3, 9), date(2026, 3, 16))


def calendar_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load validated, deduplicated calendar events with their terms and return the stored rows."""
    tables = read_tables(spark, folder, "calendar_events", "academic_terms")
    return load_events(create_run_warehouse(spark), *tables).select(
        "event_id",
        "term_id",
        "term_name",
        "event_name",
        "event_category",
        "start_date",
        "end_date",
        "seed_key",
    )


def academic_term_by_date(
    spark: SparkSession, folder: str, period: tuple[date, date] = ACADEMIC_YEAR
) -> DataFrame:
    """Return each in-term date in ``period`` with its term and occupancy factor."""
    tables = read_tables(spark, folder, "academic_terms", "calendar_events")
    return calendar.build_academic_context(*tables, *period)


def occupancy_factor_by_date(
    spark: SparkSession, folder: str, period: tuple[date, date] = ACADEMIC_YEAR
) -> DataFrame:
    """Return the planned occupancy factor per date in ``period``, from the event covering it."""
    return calendar.compute_occupancy_factors(
        read_table(spark, folder, "calendar_events"), *period
    )


def workshop_term_expansion(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Pair every workshop with every term of ``year``, flagging the pairs whose dates match."""
    tables = read_tables(spark, folder, "calendar_events", "academic_terms")
    return calendar.join_events_to_terms(*tables, [year])


def events_in_week(
    spark: SparkSession, folder: str, period: tuple[date, date] = WEEK
) -> DataFrame:
    """Return the events that start within ``period``, ordered by date."""
    return calendar.get_events_starting_between(
        read_table(spark, folder, "calendar_events"), *period
    )


def event_venue_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each event's mixed list of room and building ids to the affected rooms."""
    return calendar.resolve_venue_rooms(
        *read_tables(spark, folder, "calendar_events", "rooms")
    )


def holiday_room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned occupancy for each room and public holiday."""
    return calendar.build_holiday_plan(
        *read_tables(spark, folder, "public_holidays", "rooms")
    )


def event_occupancy_vs_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the measured occupancy in each event's rooms with the planned range."""
    tables = read_tables(spark, folder, "calendar_events", "rooms", "sensor_readings")
    return attendance.compare_event_occupancy_to_plan(*tables)


def holiday_occupancy_vs_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compare measured and planned seat utilization per holiday and room type."""
    tables = read_tables(spark, folder, "public_holidays", "rooms", "sensor_readings")
    return attendance.compare_holiday_occupancy_to_plan(*tables)


def congestion_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the half-hourly training data for the canteen and library models and export as CSV."""
    table_names = [
        "sensor_readings",
        "rooms",
        "public_holidays",
        "calendar_events",
        "academic_terms",
    ]
    dataset = attendance.build_congestion_dataset(
        *read_tables(spark, folder, *table_names)
    )
    return export_congestion(create_run_warehouse(spark), dataset)
