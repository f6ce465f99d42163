"""Live state records, one per room, holding the latest window for each sensor type."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.clock import format_utc
from roomtide.operators.latest import max_per_key

# A window's sample count only increases, so the version with more samples is the later one.
_LATEST_WINDOW_COLUMNS = (
    "ts",
    "building_id",
    "sample_count",
    "avg_value",
    "min_value",
    "max_value",
    "anomaly_type",
)


def build_state_records(
    readings: DataFrame, stored_state: DataFrame | None = None
) -> DataFrame:
    """Build state records for the rooms in ``readings``, merged with their ``stored_state``.

    Each record has a ``key`` (``room:<room_id>``), the typed ``sensors``, ``last_updated``, and
    ``fields``, a flat string map of the same data for a key-value store. Late windows never
    overwrite newer ones, so the merge is idempotent and independent of batch order.
    """
    sensor_key = ["room_id", "sensor_type"]
    latest = max_per_key(readings, sensor_key, _LATEST_WINDOW_COLUMNS)
    if stored_state is not None:
        affected_records = stored_state.join(latest, "room_id", "left_semi")
        stored_windows = affected_records.select("room_id", F.inline("sensors"))
        latest = max_per_key(
            latest.unionByName(stored_windows), sensor_key, _LATEST_WINDOW_COLUMNS
        )
    room_states = (
        latest.withColumn("entries", _build_sensor_entries())
        .groupBy("room_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("sensor_type", *_LATEST_WINDOW_COLUMNS))
            ).alias("sensors"),
            F.max("ts").alias("last_updated"),
            F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries"),
        )
    )
    last_updated_entry = _build_entry(
        F.lit("last_updated"), format_utc("last_updated", "yyyy-MM-dd'T'HH:mm:ss")
    )
    return room_states.select(
        F.concat(F.lit("room:"), "room_id").alias("key"),
        "room_id",
        "sensors",
        "last_updated",
        F.map_from_entries(F.concat("entries", F.array(last_updated_entry))).alias(
            "fields"
        ),
    )


def explode_sensor_states(records: DataFrame) -> DataFrame:
    """Explode state records into one row per room and sensor type."""
    return records.select("room_id", "last_updated", F.inline("sensors")).select(
        "room_id",
        "sensor_type",
        "ts",
        "avg_value",
        "min_value",
        "max_value",
        "sample_count",
        "anomaly_type",
        "last_updated",
    )


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode state records into one row per entry of the ``fields`` map."""
    fields = F.explode("fields").alias("field_name", "field_value")
    return records.select(F.col("key").alias("record_key"), fields)


def _build_sensor_entries() -> Column:
    """Build a sensor's string map entries, omitting the anomaly type if it is within thresholds."""

    # Java rounds a double's shortest decimal representation, so it would format 2.675 as 2.68 even
    # though the double is slightly below 2.675. Python rounds the exact value.
    @F.pandas_udf("string")
    def format_two_decimals(values: pd.Series) -> pd.Series:
        return values.map("{:.2f}".format)

    values_by_suffix = {
        "_avg": format_two_decimals("avg_value"),
        "_min": format_two_decimals("min_value"),
        "_max": format_two_decimals("max_value"),
        "_count": F.col("sample_count").cast("string"),
        "_anomaly_flag": F.when(F.isnull("anomaly_type"), "False").otherwise("True"),
        "_anomaly_type": F.col("anomaly_type"),
    }
    entries = [
        _build_entry(F.concat("sensor_type", F.lit(suffix)), value)
        for suffix, value in values_by_suffix.items()
    ]
    return F.filter(F.array(*entries), lambda entry: entry["text"].isNotNull())


def _build_entry(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("text"))
