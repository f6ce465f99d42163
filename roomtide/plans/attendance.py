"""Compare measured occupancy with the calendar's plan and build the congestion dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    dates_between,
    is_weekend,
    period_start,
    count_seconds_before,
    utc_date,
    utc_midnight,
)
from roomtide.functions.values import first_matching_label
from roomtide.operators.intervals import mean_within_intervals
from roomtide.operators.joins import null_safe_join
from roomtide.operators.ordering import with_row_number
from roomtide.plans.calendar import (
    get_date_bounds,
    unpivot_holiday_shares,
    share_type,
    explode_term_dates,
    resolve_venue_rooms,
)
from roomtide.plans.readings import filter_measured_readings

CONGESTION_ROOM_TYPES = ("canteen", "library")

_MAX_UNPRUNED_EVENT_DAYS = 7


def compare_event_occupancy_to_plan(
    events: DataFrame, rooms: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare mean occupancy during event hours with the planned range, per event and room."""
    occupancy_df = filter_measured_readings(readings, "occupancy")
    schedule_df = _with_event_dates(events, occupancy_df).withColumns(
        {
            "opens": F.when(F.isnull("start_time"), 0).otherwise(
                count_seconds_before(F.col("start_time"))
            ),
            "closes": F.when(F.isnull("end_time"), DAY // SECOND).otherwise(
                count_seconds_before(F.col("end_time"), inclusive=True)
            ),
        }
    )
    factor_cols = ["occupancy_factor_min", "occupancy_factor_max"]
    event_rooms_df = resolve_venue_rooms(
        schedule_df, rooms, ["dates", "opens", "closes", *factor_cols]
    )

    def offset_to_timestamp(seconds_col: str) -> Column:
        return F.timestamp_seconds(
            F.unix_seconds(utc_midnight("date")) + F.col(seconds_col)
        )

    # Start and end times apply to each day of an event, so build one interval per day.
    intervals_df = event_rooms_df.withColumn("date", F.explode_outer("dates")).select(
        "event_id",
        "room_id",
        (F.col("capacity") * F.col("occupancy_factor_min")).alias("planned_min"),
        (F.col("capacity") * F.col("occupancy_factor_max")).alias("planned_max"),
        offset_to_timestamp("opens").alias("since"),
        offset_to_timestamp("closes").alias("until"),
    )
    group_cols = ["event_id", "room_id", "planned_min", "planned_max"]
    verdict = first_matching_label(
        [
            ("no_data", F.col("value_count") == 0),
            ("no_plan", F.isnull("planned_min") | F.isnull("planned_max")),
            ("below", F.col("mean") < F.col("planned_min")),
            ("above", F.col("mean") > F.col("planned_max")),
            ("within", F.lit(True)),
        ]
    )
    return mean_within_intervals(
        intervals_df, occupancy_df, ["room_id"], "ts", group_cols, "avg_value"
    ).select(
        "event_id",
        "room_id",
        F.col("value_count").alias("reading_count"),
        F.col("mean").alias("measured_avg"),
        "planned_min",
        "planned_max",
        verdict.alias("verdict"),
    )


def compare_holiday_occupancy_to_plan(
    holidays: DataFrame, rooms: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the measured and planned share of occupied seats per holiday and room type."""
    holiday_dates = holidays.agg(F.collect_set("holiday_date")).scalar()
    daily_occupancy_df = (
        filter_measured_readings(readings, "occupancy")
        .withColumn("holiday_date", utc_date("ts"))
        .filter(F.array_contains(holiday_dates, F.col("holiday_date")))
        .groupBy("holiday_date", "room_id")
        .agg(F.sum("avg_value").alias("persons"), F.count("*").alias("readings"))
    )
    capacities_df = rooms.filter(F.col("capacity") > 0).select(
        "room_id", "room_type", "capacity"
    )
    room_type_stats_df = (
        daily_occupancy_df.join(capacities_df, "room_id")
        .groupBy("holiday_date", "room_type")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.count("*").alias("room_count"),
            (F.sum(F.col("persons") / F.col("capacity")) / F.sum("readings")).alias(
                "measured_share"
            ),
        )
    )
    return (
        room_type_stats_df.withColumn("share_type", share_type(F.col("room_type")))
        .join(unpivot_holiday_shares(holidays), ["holiday_date", "share_type"])
        .select(*room_type_stats_df.columns, "planned_share")
    )


def build_congestion_dataset(
    readings: DataFrame,
    rooms: DataFrame,
    holidays: DataFrame,
    events: DataFrame,
    terms: DataFrame,
    room_types: Sequence[str] = CONGESTION_ROOM_TYPES,
) -> DataFrame:
    """Build the training dataset of half-hourly occupancy and calendar features for ``room_types``."""
    selected_rooms_df = rooms.filter(F.col("room_type").isin(*room_types))
    occupancy_df = filter_measured_readings(readings, "occupancy")
    agg_funcs = {
        "avg_value": F.avg,
        "min_value": F.min,
        "max_value": F.max,
        "stddev_value": F.stddev_samp,
        "sum_avg": F.sum,
        "sample_count": F.count,
    }
    half_hourly_df = occupancy_df.groupBy(
        period_start("ts", 30 * MINUTE).alias("ts"), "room_id"
    ).agg(*[agg_func("avg_value").alias(name) for name, agg_func in agg_funcs.items()])
    holiday_names_df = holidays.selectExpr(
        "holiday_date AS date", "name AS holiday_name"
    )
    term_dates_df = explode_term_dates(
        terms, *get_date_bounds(occupancy_df, utc_date("ts"))
    )
    term_dates_df = term_dates_df.selectExpr(
        "calendar_date AS date", "true AS in_term"
    ).distinct()
    enriched_df = (
        half_hourly_df.join(
            selected_rooms_df.select("room_id", "building_id", "room_type", "capacity"),
            "room_id",
        )
        .withColumn("date", utc_date("ts"))
        .join(holiday_names_df, "date", "left")
        .join(term_dates_df, "date", "left")
    )
    bookings_df = _aggregate_bookings_by_venue(events, occupancy_df)
    for venue_col in ("room_id", "building_id"):
        venue_bookings_df = bookings_df.withColumnsRenamed(
            {"venue": venue_col, "booked": f"at_{venue_col}"}
        )
        enriched_df = null_safe_join(
            enriched_df, venue_bookings_df, [venue_col, "date"], "left"
        )
    room_booking = F.col("at_room_id")
    building_booking = F.col("at_building_id")
    categories = F.flatten(
        F.array_compact(
            F.array(room_booking["categories"], building_booking["categories"])
        )
    )
    categories_csv = F.array_join(F.sort_array(F.array_distinct(categories)), ",")
    is_exam_period = F.greatest(
        room_booking["exam"], building_booking["exam"], F.lit(False)
    )
    activity_type = first_matching_label(
        [
            ("holiday", F.isnotnull("holiday_name")),
            ("exam", is_exam_period),
            ("vacation", F.isnull("in_term")),
            ("weekend", is_weekend("ts")),
            ("teaching", F.lit(True)),
        ]
    )
    features_df = enriched_df.select(
        F.col("room_type").alias("dataset"),
        "ts",
        "building_id",
        "room_id",
        "room_type",
        F.lit("occupancy").alias("sensor_type"),
        activity_type.alias("activity_type"),
        F.when(F.size(categories) > 0, categories_csv).alias("active_events"),
        "holiday_name",
        is_weekend("ts").cast("int").alias("is_weekend"),
        F.isnotnull("holiday_name").cast("int").alias("is_holiday"),
        is_exam_period.cast("int").alias("is_exam_period"),
        "capacity",
        *agg_funcs,
    )
    return with_row_number(features_df, ["ts", "room_id"]).select(
        F.col("seq").alias("row_id"), *features_df.columns
    )


def _aggregate_bookings_by_venue(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate events into a ``booked`` struct per ``venue`` and ``date``.

    Building venues are not expanded into their rooms.
    """
    booking_agg = F.struct(
        F.collect_set("event_category").alias("categories"),
        F.bool_or(F.col("event_type") == "exam_period").alias("exam"),
    )
    return (
        _with_event_dates(events, readings)
        .withColumn("date", F.explode("dates"))
        .withColumn("venue", F.explode("venue_ids"))
        .groupBy("venue", "date")
        .agg(booking_agg.alias("booked"))
    )


def _with_event_dates(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``dates``, the array of an event's dates, pruned for long events to dates with readings.

    Pruning keeps the array small even for an event with a far-future end date.
    """
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    reading_dates = readings.agg(F.collect_set(utc_date("ts"))).scalar()
    is_long_event = F.datediff(end_date, start_date) >= _MAX_UNPRUNED_EVENT_DAYS
    with_dates_df = events.withColumn("dates", F.when(is_long_event, reading_dates))
    pruned_dates = F.filter("dates", lambda day: day.between(start_date, end_date))
    return with_dates_df.withColumn(
        "dates", F.coalesce(pruned_dates, dates_between(start_date, end_date))
    )
