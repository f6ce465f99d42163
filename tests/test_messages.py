"""Tests for message parsing, windowing and anomaly thresholds. Corrupt payloads are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from roomtide.functions.anomaly import DEFAULT_THRESHOLDS, AnomalyThreshold
from roomtide.plans.messages import (
    active_sensors,
    dead_letters,
    device_messages,
    summarize_ingest_counts,
    parse_sensor_events,
)
from roomtide.plans.room_state import build_state_records
from roomtide.plans.windows import compute_windowed_readings
from roomtide.schemas import SENSOR_TOPICS
from roomtide.sources.connectors import convert_kafka_records
from tests.rows import time_at, event, make_df, message, records, values

VALID_FIELDS = '"room_id":"r1","sensor_type":"door","value":1,"timestamp_ms":5'
EXPECTED_REJECTION_REASONS = {
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "[{" + VALID_FIELDS + "}]": "malformed",
    "{" + VALID_FIELDS: "malformed",
    "{" + VALID_FIELDS + ",}": "malformed",
    "{" + VALID_FIELDS + "} tail": "malformed",
    "{" + VALID_FIELDS + "},null]": "malformed",
    "{" + VALID_FIELDS + "},{" + VALID_FIELDS + "}": "malformed",
    "{" + VALID_FIELDS.replace('"', "'") + "}": "malformed",
    "{" + VALID_FIELDS.replace(":1", ":NaN") + "}": "malformed",
    "{}": "no_room_id",
    '{"inner":{' + VALID_FIELDS + "}}": "no_room_id",
    "{" + VALID_FIELDS.replace("room_id", "Room_Id") + "}": "no_room_id",
    "{" + VALID_FIELDS.replace('"door"', "null") + "}": "no_sensor_type",
    "{" + VALID_FIELDS.replace(":1", ':"1"') + "}": "no_value",
    "{" + VALID_FIELDS.replace(":1", ':"NaN"') + "}": "no_value",
    "{" + VALID_FIELDS.replace(":1", ":[1]") + "}": "no_value",
    "{" + VALID_FIELDS.replace(":5", ":5.0") + "}": "no_timestamp",
    "{" + VALID_FIELDS.replace(":5", f":{2**63}") + "}": "no_timestamp",
    "{" + VALID_FIELDS.replace(":5", f":{2**62}") + "}": "no_timestamp",
    " {\n" + VALID_FIELDS + ',"floor":"ground"}\n': None,
    '{"quality":{"room_id":"r2"},' + VALID_FIELDS + "}": None,
}


def create_messages_df(spark, *messages: dict):
    return make_df(spark, "broker_messages", list(messages))


def test_each_message_is_parsed_or_dead_lettered(spark):
    messages_df = create_messages_df(spark, *map(message, EXPECTED_REJECTION_REASONS))
    rejection_reasons = dict(values(dead_letters(messages_df), "payload", "reason"))
    events_df = parse_sensor_events(messages_df, keep=["payload"])
    assert (
        rejection_reasons | dict.fromkeys(values(events_df, "payload"))
        == EXPECTED_REJECTION_REASONS
    )
    assert values(events_df, "room_id", "floor", "quality") == [("r1", None, None)] * 2


def test_device_schema_is_detected_regardless_of_json_escaping(spark):
    fields = '"roomId":"r1","type":"door","value":1,"ts":5'
    expected_reasons = {
        '{"schema":"SensorReading/v1",' + fields + ',"error":null}': None,
        '{"schema":"SensorReading\\/v1",' + fields + ',"error":""}': "device_error",
        '{"schema":"\\u0053ensorReading/v1","roomId":"r1"}': "missing_field",
    }
    v2_message = message('{"schema":"SensorReading/v2",' + fields + "}")
    normalized_df = device_messages(
        create_messages_df(spark, *map(message, expected_reasons), v2_message)
    )
    assert [reason for _, reason in values(normalized_df, "message_id", "refusal")] == [
        *expected_reasons.values()
    ]


def test_mean_equal_to_threshold_is_not_anomalous(spark):
    messages, expected = [], {}
    for rule in DEFAULT_THRESHOLDS:
        anomalous_value = rule.threshold + (0.01 if rule.side == "above" else -0.01)
        for value, anomaly_type in [
            (rule.threshold, None),
            (anomalous_value, rule.anomaly_type),
        ]:
            room_id = f"{rule.sensor_type} {value}"
            messages.append(event(value, room_id=room_id, sensor_type=rule.sensor_type))
            expected[room_id] = anomaly_type
    windows_df = compute_windowed_readings(
        parse_sensor_events(create_messages_df(spark, *messages))
    )
    assert dict(values(windows_df, "room_id", "anomaly_type")) == expected


def test_threshold_rejects_invalid_side():
    with pytest.raises(ValueError, match="above"):
        AnomalyThreshold("energy", "over", 1.0, "ENERGY_SPIKE")


def test_windows_include_start_and_exclude_end(spark):
    messages = [
        event(1, time_at()),
        event(2, time_at(seconds=4.999)),
        event(4, time_at(seconds=5)),
    ]
    windows_df = compute_windowed_readings(
        parse_sensor_events(
            create_messages_df(spark, *messages, event(8, timestamp_ms=-1))
        )
    )
    assert values(windows_df, "ts", "avg_value") == [
        (datetime(1970, 1, 1, tzinfo=UTC), 8.0),
        (time_at(seconds=5), 1.5),
        (time_at(seconds=10), 4.0),
    ]


def test_room_state_fields(spark):
    messages = [
        event(31),
        event(1234.126),
        event(3, time_at(seconds=-9), sensor_type="door"),
    ]
    (record,) = records(
        build_state_records(
            compute_windowed_readings(
                parse_sensor_events(create_messages_df(spark, *messages))
            )
        )
    )
    assert record["key"] == "room:r1"
    assert dict(record["fields"]) == {
        "door_avg": "3.00",
        "door_min": "3.00",
        "door_max": "3.00",
        "door_count": "1",
        "door_anomaly_flag": "False",
        "temperature_avg": "632.56",
        "temperature_min": "31.00",
        "temperature_max": "1234.13",
        "temperature_count": "2",
        "temperature_anomaly_flag": "True",
        "temperature_anomaly_type": "TEMP_HIGH",
        "last_updated": "2026-03-12T12:00:05",
    }


def test_state_fields_round_exact_binary_value(spark):
    expected_strings = {
        0.125: "0.12",
        0.375: "0.38",
        2.675: "2.67",
        0.025: "0.03",
        -0.001: "-0.00",
    }
    expected_strings[1e23] = "99999999999999991611392.00"
    messages_df = create_messages_df(
        spark, *[event(value, room_id=text) for value, text in expected_strings.items()]
    )
    for record in records(
        build_state_records(compute_windowed_readings(parse_sensor_events(messages_df)))
    ):
        assert dict(record["fields"])["temperature_avg"] == record["room_id"]


def test_out_of_range_timestamps_are_dropped_from_events_but_counted_in_metrics(spark):
    max_epoch_ms = 9_223_372_036_854_775
    timestamps = {
        "last": max_epoch_ms,
        "beyond": max_epoch_ms + 1,
        "nanos": 1_773_316_800 * 10**9,
        "least": -(2**63),
    }
    messages_df = create_messages_df(
        spark,
        *[event(1, sensor_id=name, timestamp_ms=ms) for name, ms in timestamps.items()],
    )
    assert values(parse_sensor_events(messages_df), "sensor_id") == ["last"]
    assert values(
        summarize_ingest_counts(messages_df).whole(), "accepted", "dropped"
    ) == [(4, 0)]
    assert values(active_sensors(messages_df).whole(), "sensor_count") == [4]


def test_kafka_records_are_converted_to_broker_message_schema(spark):
    schema = """
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp"""
    payload = ("{" + VALID_FIELDS + "}").encode()
    rows = [(b"r1", payload, "sensor.raw", 0, offset, time_at()) for offset in range(9)]
    rows += [
        (None, payload, "sensor.raw", 1, 8, time_at()),
        (None, payload, "sensor.processed", 0, 9, time_at()),
    ]
    messages_df = convert_kafka_records(
        spark.createDataFrame(rows, schema), SENSOR_TOPICS
    )
    assert messages_df.dtypes == create_messages_df(spark).dtypes
    ids = [row["message_id"] for row in records(parse_sensor_events(messages_df))]
    assert ids == sorted(set(ids)) and len(ids) == len(rows)
