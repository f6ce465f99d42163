"""Command-line option definitions and the job context built from them."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.anomaly import DEFAULT_THRESHOLDS, AnomalyThreshold
from roomtide.functions.clock import DAY, SECOND, as_utc
from roomtide.ml.datasets import DATASETS, Dataset, apply_dataset_overrides
from roomtide.ml.training import STAGES
from roomtide.plans.nodes import HEARTBEAT_TIMEOUT
from roomtide.plans.windows import WINDOW_DURATION
from roomtide.queries import get_named_queries
from roomtide.schemas import SENSOR_TOPICS
from roomtide.session import build_session
from roomtide.sources.catalog import TABLE_LAYOUTS, Warehouse
from roomtide.sources.inputs import read_table
from roomtide.warehouse.readings import COMPACT_AFTER, RETENTION_PERIOD


def seconds(text: str) -> timedelta:
    """Parse a positive number of seconds."""
    if float(text) <= 0:
        raise ValueError(text)
    return float(text) * SECOND


def days(text: str) -> timedelta:
    """Parse a positive number of days."""
    return seconds(text) * (DAY // SECOND)


def toml_file(path: str) -> dict:
    """Read and parse a TOML file."""
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def limits_file(path: str) -> list[AnomalyThreshold]:
    """Load anomaly thresholds from the ``[[limit]]`` tables of a TOML file."""
    return [AnomalyThreshold(**entry) for entry in toml_file(path)["limit"]]


def _option(text: str, **kwargs) -> dict:
    return {"help": text, **kwargs}


_DATASET_NAMES = [dataset.name for dataset in DATASETS]
_JSON_OUTBOXES = ["room_updates", "alerts", "alert_withdrawals", "node_offline"]

OPTIONS = {
    "query": _option(
        "a name that 'list-queries' shows", choices=get_named_queries(), metavar="QUERY"
    ),
    "table": _option(
        "a table of the warehouse", choices=TABLE_LAYOUTS, metavar="TABLE"
    ),
    "outbox": _option("an outbox of JSON events", choices=_JSON_OUTBOXES),
    "dataset": _option("the dataset whose model is used", choices=_DATASET_NAMES),
    "statement": _option("a SQL query over the warehouse's tables and views"),
    "--csv": _option("CSV file, or folder of them, with a header", required=True),
    "--target": _option("the column to predict, if not the dataset's usual one"),
    "--min-parts": _option(
        "folders that a day must have to be rewritten", type=int, default=2
    ),
    "--data": _option("folder of input tables", required=True),
    "--warehouse": _option("folder of the stored tables and outboxes", required=True),
    "--workspace": _option("folder of features, models and reports", required=True),
    "--report": _option("folder for the report", required=True),
    "--output": _option(
        "new Parquet folder for the result; without it some rows are shown"
    ),
    "--now": _option(
        "ISO 8601 time to use for the present", type=datetime.fromisoformat
    ),
    "--checkpoint": _option(
        "folder in which the stream keeps its progress", required=True
    ),
    "--every": _option(
        "seconds between micro-batches", type=seconds, default=WINDOW_DURATION
    ),
    "--once": _option("work off what is available, then stop", action="store_true"),
    "--files-per-batch": _option("most input files per micro-batch", type=int),
    "--kafka": _option("Kafka servers to read messages from instead of --data"),
    "--to-kafka": _option("Kafka servers to write to", required=True),
    "--to-topic": _option("Kafka topic to write to", required=True),
    "--jdbc": _option("JDBC URL of the database", required=True),
    "--jdbc-options": _option(
        "TOML file with user, password and partitioning", type=toml_file
    ),
    "--topics": _option(
        "topics that carry sensor messages", nargs="+", default=SENSOR_TOPICS
    ),
    "--window": _option("seconds per reading", type=seconds, default=WINDOW_DURATION),
    "--limits": _option(
        "TOML file of anomaly limits", type=limits_file, default=DEFAULT_THRESHOLDS
    ),
    "--tolerance": _option(
        "refuse events more than these seconds late or ahead", type=seconds
    ),
    "--timeout": _option(
        "seconds a node may be silent", type=seconds, default=HEARTBEAT_TIMEOUT
    ),
    "--keep-days": _option(
        "days for which readings are kept", type=days, default=RETENTION_PERIOD
    ),
    "--after-days": _option(
        "age at which a day is compacted", type=days, default=COMPACT_AFTER
    ),
    "--datasets": _option("datasets to work on", nargs="+", choices=_DATASET_NAMES),
    "--stages": _option("stages to run", nargs="+", choices=STAGES, default=STAGES),
    "--parameters": _option(
        "TOML file of targets, test share and model settings", type=toml_file
    ),
}


def command(*options: str) -> Callable[[Callable], Callable]:
    """Mark a function that takes a ``Job`` as a CLI command with the given ``OPTIONS``."""

    def decorator(handler: Callable) -> Callable:
        handler.options = options
        return handler

    return decorator


class Job(argparse.Namespace):
    """Parsed arguments for one command, with lazy access to Spark and the warehouse."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"roomtide {self.command}"
        )

    @cached_property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    @cached_property
    def moment(self) -> datetime:
        return as_utc(self.now or datetime.now(UTC))

    def read(self, name: str) -> DataFrame:
        """Read a table from the warehouse if it is loaded there, otherwise from the input directory."""
        if name in TABLE_LAYOUTS and self.store.table(name).parts():
            return self.store.table(name).read()
        return read_table(self.spark, self.data, name)

    def chosen(self, names: list[str] | None) -> list[Dataset]:
        """The named datasets, or all, with the settings of ``--parameters``."""
        return [
            d
            for d in apply_dataset_overrides(self.parameters or {})
            if not names or d.name in names
        ]
