"""Tests for detecting late events without parsing every payload. All messages are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomtide.streaming import lateness
from tests.rows import time_at, event, make_df, values


def test_prefilter_skips_on_time_payloads_without_missing_rejections(
    spark, monkeypatch
):
    now_ms = int(time_at().timestamp() * 1000)
    on_time_fields = [
        f'"timestamp_ms":{now_ms - 600_000}',
        f'"timestamp_ms": {now_ms + 600_000},"floor":1',
    ]
    rejected_fields = [
        f'"timestamp_ms":{now_ms - 600_001}',
        f'"timestamp_ms":{now_ms + 600_001}',
        f'"timestamp_ms":-{now_ms}',
        f'"timestamp_ms":{now_ms}000',
        '"timestamp_ms"\n:\t5',
        f'"timestamp_ms":{now_ms},"timestamp_ms":5',
        f'"timestamp_ms":5,"sent":{{"timestamp_ms":{now_ms}}}',
        f'"sent":{{"timestamp_ms":{now_ms}}},"timestamp\\u005fms":5',
    ]
    base_fields = '"room_id":"r1","sensor_type":"energy","value":1'
    payloads = [
        f"{{{base_fields},{ts_fields}}}"
        for ts_fields in (*on_time_fields, *rejected_fields)
    ] + [None, "", f":{now_ms},"]
    rows = [
        {**event(1), "message_id": n, "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    messages_df = make_df(spark, "broker_messages", rows).withColumn(
        "received_at", F.lit(time_at())
    )
    assert values(
        messages_df.filter(lateness._plainly_punctual(lateness.LATENESS_TOLERANCE)),
        "message_id",
    ) == [0, 1]

    rejections = values(
        lateness.get_rejected_events(messages_df), "message_id", "reason"
    )
    assert len(rejections) == len(rejected_fields)
    monkeypatch.setattr(lateness, "_plainly_punctual", lambda tolerance: F.lit(False))
    assert rejections == values(
        lateness.get_rejected_events(messages_df), "message_id", "reason"
    )
