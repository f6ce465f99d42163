"""Academic calendar queries: terms, events and holidays, and the rooms and dates they cover.

Date ranges are exploded into one row per day and equi-joined to avoid nested loop joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import dates_between
from roomtide.operators.joins import join_dimension
from roomtide.operators.latest import top_n_per_key
from roomtide.operators.ordering import with_row_number

# Default occupancy factor for dates with no planned occupancy.
NEUTRAL_FACTOR = 1.0
# Room types with a planned holiday occupancy share; "other" covers all remaining types.
HOLIDAY_SHARE_TYPES = (
    "classroom",
    "lab",
    "library",
    "canteen",
    "office",
    "auditorium",
    "hostel",
    "outdoor",
    "other",
)


def explode_term_dates(
    terms: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each term into one row per ``calendar_date``, clipped to the given date range."""
    bounds = {
        "_first": F.greatest("start_date", start_date),
        "_last": F.least("end_date", end_date),
    }
    calendar_date = F.explode(dates_between(F.col("_first"), F.col("_last")))
    return terms.withColumns(bounds).select(
        *terms.columns, calendar_date.alias("calendar_date")
    )


def get_date_bounds(df: DataFrame, date_col: Column | str) -> list[Column]:
    """Return the minimum and maximum of ``date_col`` as scalar subqueries."""
    return [df.agg(agg_func(date_col)).scalar() for agg_func in (F.min, F.max)]


def compute_occupancy_factors(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the planned occupancy factor for every date from ``start_date`` to ``end_date``.

    Of the events that cover a date, the one with the smallest id takes precedence, and the factor
    is the midpoint of its range. ``event_count`` counts all events that cover the date.
    """
    midpoint = (F.col("occupancy_factor_min") + F.col("occupancy_factor_max")) / 2
    event_ranges_df = events.groupBy(
        F.greatest("start_date", F.lit(start_date)).alias("first"),
        F.least("end_date", F.lit(end_date)).alias("last"),
    ).agg(
        F.min(F.struct("event_id", midpoint.alias("factor"))).alias("event"),
        F.count("*").alias("event_count"),
    )
    full_range_df = events.sparkSession.range(1).select(
        F.lit(start_date).alias("first"),
        F.lit(end_date).alias("last"),
        F.lit(0).alias("event_count"),
    )
    return (
        event_ranges_df.unionByName(full_range_df, allowMissingColumns=True)
        .withColumn(
            "calendar_date", F.explode(dates_between(F.col("first"), F.col("last")))
        )
        .groupBy("calendar_date")
        .agg(F.min("event").alias("event"), F.sum("event_count").alias("event_count"))
        .select(
            "calendar_date",
            "event.event_id",
            "event_count",
            F.coalesce("event.factor", F.lit(NEUTRAL_FACTOR)).alias("occupancy_factor"),
        )
    )


def get_active_terms(terms: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the active term for each date in the range, using the earliest if terms overlap."""
    term_dates_df = explode_term_dates(terms, F.lit(start_date), F.lit(end_date))
    return top_n_per_key(
        term_dates_df, ["calendar_date"], ["start_date", "term_id"]
    ).drop("seq")


def build_academic_context(
    terms: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each in-term date in the range with its term and planned occupancy factor."""
    return (
        get_active_terms(terms, start_date, end_date)
        .join(compute_occupancy_factors(events, start_date, end_date), "calendar_date")
        .select("calendar_date", "term_id", "term_name", "occupancy_factor")
    )


def join_events_to_terms(
    events: DataFrame,
    terms: DataFrame,
    years: Sequence[int],
    category: str = "workshop",
) -> DataFrame:
    """Pair each event in ``category`` with every term in ``years``.

    ``in_term`` indicates whether the event starts within the term.
    """
    event_years_df = events.filter(F.col("event_category") == category).select(
        "event_id",
        "event_name",
        "start_date",
        F.explode(F.lit(list(years))).alias("term_year"),
    )
    term_ranges_df = terms.withColumnsRenamed(
        {"start_date": "term_start", "end_date": "term_end"}
    )
    in_term = F.col("start_date").between(F.col("term_start"), F.col("term_end"))
    return join_dimension(
        event_years_df, term_ranges_df, "term_year", spread_by="event_id", how="inner"
    ).select(
        "event_id",
        "term_id",
        "event_name",
        "start_date",
        "term_name",
        in_term.alias("in_term"),
    )


def get_events_starting_between(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return events that start within the inclusive date range, numbered in date order."""
    filtered_df = events.filter(
        F.col("start_date").between(start_date, end_date)
    ).select(
        "event_id",
        "event_type",
        "event_name",
        "event_category",
        "start_date",
        "end_date",
        "start_time",
        "end_time",
        "venue_ids",
    )
    return with_row_number(filtered_df, ["start_date", "event_id"]).select(
        "seq", *filtered_df.columns
    )


def resolve_venue_rooms(
    events: DataFrame, rooms: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Resolve venue ids (room or building ids) to rooms, returning one row per event and room.

    ``matched_by`` is ``room`` or ``building``. ``extra_cols`` lists event columns to pass through.
    """
    venues_df = events.select(
        "event_id", *extra_cols, F.explode(F.array_distinct("venue_ids")).alias("id")
    )
    join_keys = F.stack(F.lit(2), "room_id", F.lit(True), "building_id", F.lit(False))
    room_cols = ["room_id", "building_id", "capacity"]
    return (
        venues_df.join(rooms.select(*room_cols, join_keys.alias("id", "direct")), "id")
        .groupBy("event_id", *room_cols, *extra_cols)
        .agg(F.when(F.max("direct"), "room").otherwise("building").alias("matched_by"))
    )


def share_type(room_type: Column) -> Column:
    """Map a room type to its holiday share type, defaulting to ``other``."""
    return F.when(room_type.isin(*HOLIDAY_SHARE_TYPES), room_type).otherwise("other")


def unpivot_holiday_shares(holidays: DataFrame) -> DataFrame:
    """Unpivot to one row per holiday and ``share_type``, with the ``planned_share`` of seats in use."""
    share_cols = [
        F.col(f"occupancy_{name}").alias(name) for name in HOLIDAY_SHARE_TYPES
    ]
    id_cols = ["holiday_date", F.col("name").alias("holiday_name")]
    return holidays.unpivot(id_cols, share_cols, "share_type", "planned_share")


def build_holiday_plan(holidays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the planned occupancy share and headcount for every room on every holiday."""
    keyed_rooms_df = rooms.withColumn("share_type", share_type(F.col("room_type")))
    shares_df = unpivot_holiday_shares(holidays)
    return join_dimension(
        keyed_rooms_df, shares_df, "share_type", spread_by="room_id", how="inner"
    ).select(
        "holiday_date",
        "holiday_name",
        "room_id",
        "room_type",
        "planned_share",
        (F.col("planned_share") * F.col("capacity")).alias("planned_persons"),
    )
