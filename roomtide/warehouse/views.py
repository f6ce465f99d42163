"""Materialized views. A refresh replaces a view atomically, so readers never see partial data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.plans.anomalies import hourly_counts
from roomtide.plans.attendance import CONGESTION_ROOM_TYPES
from roomtide.plans.messages import device_messages
from roomtide.plans.readings import latest_occupancy
from roomtide.plans.rollups import compute_daily_energy
from roomtide.session import run_in_parallel
from roomtide.sources.catalog import Warehouse
from roomtide.sources.csv_files import write_csv

log = logging.getLogger(__name__)

VIEWS: dict[str, Callable[[DataFrame, datetime], DataFrame]] = {
    "latest_occupancy": lambda readings, now: latest_occupancy(readings),
    "hourly_anomalies": hourly_counts,
    "daily_room_energy": lambda readings, now: compute_daily_energy(readings),
}


def refresh_view(
    warehouse: Warehouse, name: str, readings: DataFrame, now: datetime
) -> DataFrame:
    """Recompute one of the ``VIEWS`` and return the materialized result."""
    return warehouse.materialize(name, VIEWS[name](readings, now))


def store_device_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Materialize the output of ``device_messages`` and return the valid events.

    Rejected messages are counted by reason in the ``device_refusals`` view.
    """
    normalized_df = warehouse.materialize("device_messages", device_messages(messages))
    rejected_df = normalized_df.filter(F.col("refusal").isNotNull())
    counts = warehouse.materialize(
        "device_refusals", rejected_df.groupBy("refusal").count()
    )
    log.info("device messages refused: %s", dict(counts.collect()))
    return normalized_df.filter(F.col("refusal").isNull()).drop("refusal")


def export_congestion(warehouse: Warehouse, congestion_df: DataFrame) -> DataFrame:
    """Materialize the output of ``build_congestion_dataset``, export it to CSV and return it.

    Each version of the ``congestion`` export contains ``canteen.csv`` and ``library.csv``, so the
    ML jobs can use it as their data directory.
    """
    materialized_df = warehouse.materialize("congestion", congestion_df)
    with warehouse.export("congestion").new() as version:

        def export(name: str) -> None:
            write_csv(
                materialized_df.filter(F.col("dataset") == name),
                f"{version.path}/{name}.csv",
            )

        run_in_parallel(
            warehouse.spark, *[partial(export, name) for name in CONGESTION_ROOM_TYPES]
        )
    return materialized_df
