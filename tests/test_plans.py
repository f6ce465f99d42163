"""Test the physical plan properties that determine how queries scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from roomtide.dashboard import Dashboard
from roomtide.operators.ordering import with_row_number
from roomtide.queries import get_named_queries
from roomtide.session import configured
from tests.rows import time_at, make_df, reading

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "academic_term_by_date",
        "active_subscriptions",
        "alert_broadcast",
        "anomaly_rule_backtest",
        "current_room_status",
        "entity_lookups",
        "event_occupancy_vs_plan",
        "prediction_accuracy",
        "referential_report",
    ],
)
def test_unbounded_tables_are_not_broadcast_or_cross_joined(
    spark, sample, plan_of, name
):
    assert not re.search("Broadcast|Cartesian", plan_of(QUERIES[name](spark, sample)))


@pytest.mark.parametrize("name", ["holiday_room_occupancy", "workshop_term_expansion"])
def test_calendar_expansions_use_broadcast_hash_joins(spark, sample, plan_of, name):
    assert "BroadcastHashJoin" in plan_of(QUERIES[name](spark, sample))


@pytest.mark.parametrize(
    "name", ["room_directory", "events_in_week", "target_summary_stats"]
)
def test_global_ordering_avoids_single_partition(spark, sample, plan_of, name):
    assert "SinglePartition" not in plan_of(QUERIES[name](spark, sample))


def test_row_numbering_shuffles_only_partition_offsets(spark, plan_of):
    plan = plan_of(
        with_row_number(spark.range(100).withColumn("cargo", F.hex("id")), ["id"])
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "cargo" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    "name", ["last_five_readings", "newest_alerts", "current_room_forecasts"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample))
    )


def test_payload_is_parsed_once(spark, sample, plan_of):
    assert (
        plan_of(QUERIES["sensor_event_decode"](spark, sample)).count("from_json") == 1
    )


def test_warehouse_scan_pushes_down_filters_and_prunes_columns(
    spark, warehouse, plan_of
):
    warehouse.table("sensor_readings").replace(
        make_df(spark, "sensor_readings", [reading()])
    )
    plan = plan_of(
        Dashboard(spark, warehouse.root).readings_between(
            "r1", time_at(hours=-1), time_at()
        )
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2026-03-12", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(room_id,r1\).*GreaterThanOrEqual\(ts", plan
    )
    assert "anomaly_type" not in plan
