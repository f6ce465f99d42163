"""Alert listings and statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import MINUTE, timestamp_literal, micros
from roomtide.operators.joins import null_safe_join
from roomtide.operators.latest import DEFAULT_PAGE_SIZE, first_pages
from roomtide.operators.ordering import quantiles, sort_balanced, value_ranks

_ALERT_LIST_COLUMNS = (
    "alert_id",
    "room_id",
    "severity",
    "anomaly_type",
    "message",
    "triggered_at",
)


def open_alerts(alerts: DataFrame, now: datetime) -> DataFrame:
    """Return unresolved alerts with their age in whole minutes, newest first."""
    age_micros = F.unix_micros(timestamp_literal(now)) - F.unix_micros("triggered_at")
    age_minutes = F.call_function("div", age_micros, F.lit(micros(MINUTE))).alias(
        "duration_minutes"
    )
    unresolved_df = alerts.filter(~F.col("resolved")).select(
        *_ALERT_LIST_COLUMNS, age_minutes
    )
    return sort_balanced(unresolved_df, [F.desc_nulls_first("triggered_at")])


def get_latest_alerts_by_severity(
    alerts: DataFrame,
    severities: Sequence[str] = ("all", "info", "warning", "critical"),
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the first page of alerts per severity filter, newest first.

    The ``all`` filter matches every alert.
    """
    filters = {
        name: F.lit(True) if name == "all" else F.col("severity") == name.upper()
        for name in severities
    }
    order_by = [F.desc_nulls_first("triggered_at"), "alert_id"]
    listing_df = alerts.select(*_ALERT_LIST_COLUMNS, "resolved")
    return first_pages(listing_df, filters, "severity_filter", order_by, limit)


def compute_resolution_times(alerts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute alert counts and mean and exact median resolution times per building and severity.

    Alerts for unregistered rooms are grouped under a null building. Alerts with a missing
    timestamp or a negative duration are counted but excluded from the resolution times.
    """
    group_cols = ["building_id", "severity"]
    elapsed_micros = F.unix_micros("resolved_at") - F.unix_micros("triggered_at")
    minutes = F.when(
        F.col("resolved") & (elapsed_micros >= 0), elapsed_micros / micros(MINUTE)
    )
    durations_df = alerts.join(
        rooms.select("room_id", "building_id"), "room_id", "left"
    ).select(*group_cols, "resolved", minutes.alias("minutes"))
    totals_df = durations_df.groupBy(group_cols).agg(
        F.count("*").alias("alert_count"),
        F.count_if(~F.col("resolved")).alias("open_count"),
        F.count("minutes").alias("timed_count"),
        F.avg("minutes").alias("mean_minutes"),
    )
    ranks_df = value_ranks(durations_df, group_cols, "minutes")
    medians_df = quantiles(ranks_df, group_cols, "minutes", {"median_minutes": 0.5})
    return null_safe_join(totals_df, medians_df, group_cols, "left")
