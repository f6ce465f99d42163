"""Validate, deduplicate and load events into the calendar tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.operators.joins import null_safe_join
from roomtide.plans.calendar import get_date_bounds, explode_term_dates
from roomtide.plans.quality import first_violated_rule
from roomtide.session import cached, run_in_parallel
from roomtide.sources.catalog import Warehouse

# Events that match on these columns are duplicates.
_EVENT_DEDUP_KEY = ["event_name", "start_date"]


def load_events(warehouse: Warehouse, events: DataFrame, terms: DataFrame) -> DataFrame:
    """Insert valid events into ``calendar_events`` and, per matching term, into ``term_events``.

    An event matches every term that contains its start date. Events that fail validation, are
    duplicates or match no term are quarantined. Returns the rows inserted into ``term_events``;
    reloading the same events inserts nothing.
    """
    term_events_table = warehouse.table("term_events")
    events_table = warehouse.table("calendar_events")
    term_dates = explode_term_dates(terms, *get_date_bounds(events, "start_date"))
    term_dates = term_dates.selectExpr(
        "calendar_date AS start_date", "term_id", "term_name"
    )
    validated = events.withColumn(
        "reason", first_violated_rule("event_dates", "event_factors")
    )

    # When deduplicating, prefer an already stored event, then the new event with the smallest ID.
    candidates = validated.filter(F.col("reason").isNull()).select(
        *_EVENT_DEDUP_KEY, _dedup_priority(is_new=True)
    )
    if term_events_table.parts():
        candidates = candidates.union(
            term_events_table.read().select(
                *_EVENT_DEDUP_KEY, _dedup_priority(is_new=False)
            )
        )
    canonical_ids = candidates.groupBy(_EVENT_DEDUP_KEY).agg(
        F.min("claim")["event_id"].alias("winner")
    )

    reason = F.coalesce(
        "reason",
        F.when(F.col("event_id") != F.col("winner"), "double_entry"),
        F.when(F.col("term_id").isNull(), "no_term"),
    )
    classified = (
        null_safe_join(validated, canonical_ids, _EVENT_DEDUP_KEY, "left")
        .join(term_dates, "start_date", "left")
        .select(
            *events.columns, "term_id", "term_name", _seed_key(), reason.alias("reason")
        )
    )
    with cached(classified):
        rejected = classified.filter(F.col("reason").isNotNull()).select(
            *events.columns, "reason"
        )
        accepted = classified.filter(F.col("reason").isNull()).drop("reason")
        inserted, *_ = run_in_parallel(
            warehouse.spark,
            lambda: term_events_table.insert_absent(accepted),
            lambda: events_table.insert_absent(accepted.select(events.columns)),
            lambda: warehouse.quarantine("calendar_events", rejected),
        )
    return inserted


def _dedup_priority(is_new: bool) -> Column:
    return F.struct(F.lit(is_new).alias("is_new"), "event_id").alias("claim")


def _seed_key() -> Column:
    """Return the MD5 of ``category|YYYY|MMDD`` as a reproducible seed for deterministic events."""
    date_suffix = F.format_string(
        "|%04d|%02d%02d",
        F.year("start_date"),
        F.month("start_date"),
        F.dayofmonth("start_date"),
    )
    digest = F.md5(F.concat("event_category", date_suffix))
    return F.when(F.col("is_deterministic"), digest).alias("seed_key")
