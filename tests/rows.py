"""Builders for small input tables. All names, messages and measurements are synthetic."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roomtide.queries.common import AS_OF
from roomtide.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_id_counter = count(1)
_START_TIME = time.time()


def time_at(**offset: float) -> datetime:
    """Return a timestamp offset from ``AS_OF``, the reference time of the queries."""
    return AS_OF + timedelta(**offset)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string; missing fields are null."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = [tuple(row.values()) for row in records(df.select(*columns))]
    rows.sort(key=_nulls_first_key)
    return rows if len(columns) > 1 else [value for (value,) in rows]


def add_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Add a Parquet file to an input table. Streams read the files in the order they were added."""
    file_number = next(_id_counter)
    path = Path(data_dir) / f"{table}.parquet" / f"{file_number:06d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(make_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (_START_TIME, _START_TIME + file_number))
    temp_path.rename(path)


def message(payload: str | None, received_at: datetime = AS_OF, **changes) -> dict:
    row = {"message_id": next(_id_counter), "topic": "sensor.raw", "topic_partition": 0}
    return {**row, "received_at": received_at, "payload": payload, **changes}


def event(
    value: float, ts: datetime = AS_OF, received_at: datetime | None = None, **fields
) -> dict:
    """Build a message for a temperature sample in room r1; ``fields`` override the defaults."""
    body = {
        "room_id": "r1",
        "building_id": "b1",
        "sensor_type": "temperature",
        "value": value,
    }
    payload = json.dumps(
        {**body, "timestamp_ms": round(ts.timestamp() * 1000), **fields}
    )
    return message(payload, received_at or ts)


def make_heartbeat(node: str, received_at: datetime, **fields) -> dict:
    return message(
        json.dumps(fields), received_at, topic="node.heartbeat", msg_key=node
    )


def reading(ts: datetime = AS_OF, **changes) -> dict:
    row = {"ts": ts, "room_id": "r1", "building_id": "b1", "sensor_type": "temperature"}
    return {**row, "avg_value": 20.0, "sample_count": 1, "created_at": ts, **changes}


def room(room_id: str = "r1", **changes) -> dict:
    row = {
        "room_id": room_id,
        "name": room_id,
        "building_id": "b1",
        "floor": 0,
        "capacity": 20,
    }
    return {**row, "room_type": "lab", **changes}


def building(building_id: str = "b1", **changes) -> dict:
    return {"building_id": building_id, "name": building_id, "floors": 1, **changes}


def alert(alert_id: str, **changes) -> dict:
    return {
        "alert_id": alert_id,
        "room_id": "r1",
        "severity": "INFO",
        "resolved": False,
        **changes,
    }


def make_request(
    kind: str, target_id: str | None = None, ts: datetime = AS_OF, **changes
) -> dict:
    row = {
        "request_id": next(_id_counter),
        "ts": ts,
        "session_id": "s1",
        "user_role": "admin",
    }
    return {**row, "request_type": kind, "target_id": target_id, **changes}


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
