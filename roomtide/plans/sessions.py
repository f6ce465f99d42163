"""Dashboard sessions: connections, room subscriptions and delivered events.

A session's requests are applied in order of ``ts``, then ``request_id``. This sort key is stored
in the ``turn`` column. The request log is converted to time spans, which are joined with events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import (
    END_OF_TIME_MICROS,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_datetime,
    timestamp_literal,
    timestamp_sequence,
    period_start,
    shift_timestamp,
)
from roomtide.operators.intervals import (
    TILE_PERIODS,
    min_timestamp,
    interval_join,
    aggregate_within_intervals,
)
from roomtide.operators.joins import null_safe_join, union_all
from roomtide.operators.ordering import with_running_aggregate
from roomtide.operators.summaries import Measure
from roomtide.plans.nodes import HEARTBEAT_TIMEOUT, detect_offline_events

_SUBSCRIBE_REQUEST_TYPES = ("subscribe.room", "subscribe.building")
# Alerts from all rooms share one timeline, so they need finer time buckets than a single sensor.
_ALERT_PERIODS = (SECOND / 2500, SECOND / 50, *TILE_PERIODS)
_DELIVERY_PERIOD = 15 * MINUTE


def build_connection_spans(requests: DataFrame) -> DataFrame:
    """Build each session's connection spans; ``until`` is null while it is still connected."""
    connects = _with_span_end(
        _select_sequenced_requests(requests, "connect", "disconnect"),
        ["session_id"],
        "disconnect",
    )
    return _spans(connects, ["session_id"])


def admin_connections(requests: DataFrame) -> DataFrame:
    """Build admin connection spans, treating a connect with any other role as a disconnect."""
    is_non_admin_connect = (F.col("request_type") == "connect") & ~F.col(
        "user_role"
    ).eqNullSafe("admin")
    request_type = F.when(is_non_admin_connect, "disconnect").otherwise(
        F.col("request_type")
    )
    return build_connection_spans(requests.withColumn("request_type", request_type))


def with_connected_count(
    events: DataFrame, spans: DataFrame, time_column: str, output_column: str
) -> DataFrame:
    """Add the number of spans open at each event's ``time_column``, using one running total."""
    deltas = (
        spans.selectExpr("stack(2, since, 1L, until, -1L) AS (moment, _change)")
        .filter(F.isnotnull("moment"))
        .withColumn(
            time_column, F.greatest("moment", min_timestamp(events, time_column))
        )
        .groupBy(time_column)
        .agg(F.sum("_change").alias("_change"))
    )
    timeline = union_all([events.drop(output_column), deltas])
    deltas_first = [time_column, F.isnull("_change")]
    counted = with_running_aggregate(
        timeline, [], deltas_first, F.sum, F.zeroifnull("_change"), output_column
    )
    return counted.filter(F.isnull("_change")).drop("_change")


def build_subscription_spans(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Build subscription spans per session and room; ``until`` is null while still subscribed.

    Spans for the same session and room never overlap, even if several subscriptions cover the room.
    """
    sequenced = _select_sequenced_requests(
        requests, *_SUBSCRIBE_REQUEST_TYPES, "unsubscribe.room", "disconnect"
    )
    room_requests = _expand_targets_to_rooms(
        _with_span_end(sequenced, ["session_id"], "disconnect"), rooms
    )
    subscription_key = ["session_id", "room_id"]
    return _spans(
        _with_span_end(room_requests, subscription_key, "unsubscribe.room"),
        subscription_key,
    )


def get_active_subscriptions(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the room subscriptions still active after all requests, with their start times.

    Equivalent to the open spans from ``build_subscription_spans``. Only the last disconnect or
    unsubscribe matters here, so no sort is needed.
    """
    subscriptions = _select_sequenced_requests(requests, *_SUBSCRIBE_REQUEST_TYPES)
    still_connected = _filter_after_last_stop(
        subscriptions,
        _select_sequenced_requests(requests, "disconnect"),
        ["session_id"],
    )
    unsubscribes = _select_sequenced_requests(
        requests, "unsubscribe.room"
    ).withColumnRenamed("target_id", "room_id")
    subscription_key = ["session_id", "room_id"]
    return (
        _filter_after_last_stop(
            _expand_targets_to_rooms(still_connected, rooms),
            unsubscribes,
            subscription_key,
        )
        .groupBy(subscription_key)
        .agg(F.min("turn.ts").alias("following_since"))
    )


def compute_deliveries(updates: DataFrame, subscription_spans: DataFrame) -> DataFrame:
    """Return one row per reading and session subscribed to its room when it was written."""
    return interval_join(
        subscription_spans, updates, ["room_id"], "created_at", _DELIVERY_PERIOD
    ).select(
        "session_id",
        "room_id",
        "sensor_type",
        "ts",
        "avg_value",
        "anomaly_flag",
        F.col("created_at").alias("published_at"),
    )


def build_subscription_snapshots(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest written reading per sensor type as of each room subscription request.

    This is an as-of join: readings and requests are unioned into one timeline per sensor, and a
    running max carries the latest reading forward. Readings written before the first request are
    pre-aggregated into one row per sensor.
    """
    subscriptions = (
        requests.filter(
            (F.col("request_type") == "subscribe.room") & (F.col("target_id") != "")
        )
        .select("request_id", "session_id", F.col("target_id").alias("room_id"), "ts")
        .distinct()
        .withColumnRenamed("ts", "at")
    )
    sensor_key = ["room_id", "sensor_type"]
    written_readings = (
        readings.filter(F.col("created_at").isNotNull())
        .withColumn("at", F.greatest("created_at", min_timestamp(requests, "ts")))
        .groupBy(*sensor_key, "at")
        .agg(
            F.max(F.struct("ts", "created_at", "avg_value", "anomaly_flag")).alias(
                "reading"
            )
        )
    )
    sensor_requests = subscriptions.join(
        readings.select(sensor_key).distinct(), "room_id"
    )
    timeline = written_readings.unionByName(sensor_requests, allowMissingColumns=True)
    readings_first = ["at", F.asc_nulls_first("request_id")]
    return (
        with_running_aggregate(
            timeline, sensor_key, readings_first, F.max, F.col("reading"), "known"
        )
        .filter(F.col("request_id").isNotNull() & F.col("known").isNotNull())
        .select(
            "request_id",
            "session_id",
            *sensor_key,
            F.col("known.ts").alias("reading_ts"),
            "known.avg_value",
            "known.anomaly_flag",
        )
    )


def summarize_alerts_received(requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize the alerts each session received. Alerts are sent to all connected sessions."""
    sessions = requests.select("session_id").distinct()
    connection_spans = build_connection_spans(requests).withColumn(
        "until", F.coalesce("until", F.timestamp_micros(F.lit(END_OF_TIME_MICROS)))
    )
    measures = {
        "alerts_received": Measure(F.count("*"), F.sum),
        "critical_received": Measure(
            F.count_if(F.col("severity") == "CRITICAL"), F.sum
        ),
        "first_alert_at": Measure(F.min("created_at"), F.min),
        "last_alert_at": Measure(F.max("created_at"), F.max),
    }
    sent_alerts = alerts.filter(F.col("created_at") >= min_timestamp(requests, "ts"))
    alert_stats = aggregate_within_intervals(
        connection_spans,
        sent_alerts,
        [],
        "created_at",
        ["session_id"],
        measures,
        _ALERT_PERIODS,
    )
    session_stats = sessions.join(alert_stats, "session_id", "left")
    return session_stats.fillna(0, ["alerts_received", "critical_received"])


def build_monitoring_series(
    requests: DataFrame,
    readings: DataFrame,
    alerts: DataFrame,
    messages: DataFrame,
    now: datetime,
    lookback: timedelta = 3 * HOUR,
    step: timedelta = MINUTE,
    timeout: timedelta = HEARTBEAT_TIMEOUT,
) -> DataFrame:
    """Count connected sessions and cumulative events by type at each ``mark`` up to ``now``."""
    end = floor_datetime(now, step)
    start = floor_datetime(end - lookback, step)

    def build_deltas(
        series: str, df: DataFrame, time_column: str, sign: int = 1
    ) -> DataFrame:
        next_mark = period_start(shift_timestamp(time_column, step - MICROSECOND), step)
        return df.filter(F.col(time_column) <= timestamp_literal(end)).select(
            F.lit(series).alias("series"),
            F.greatest(next_mark, timestamp_literal(start)).alias("mark"),
            F.lit(sign).alias("change"),
        )

    series_names = [
        "connected_sessions",
        "updates_total",
        "alerts_total",
        "offline_total",
    ]
    time_spine = (
        requests.sparkSession.range(1)
        .select(
            F.explode(F.lit(series_names)).alias("series"), F.lit(0).alias("change")
        )
        .withColumn(
            "mark",
            F.explode(timestamp_sequence(start, (end - start) // step + 1, step)),
        )
    )
    connection_spans = build_connection_spans(requests)
    deltas = [
        time_spine,
        build_deltas("connected_sessions", connection_spans, "since"),
        build_deltas("connected_sessions", connection_spans, "until", sign=-1),
        build_deltas("updates_total", readings, "created_at"),
        build_deltas("alerts_total", alerts, "created_at"),
        build_deltas(
            "offline_total",
            detect_offline_events(messages, now, timeout),
            "detected_at",
        ),
    ]
    return (
        union_all(deltas)
        .groupBy("series", "mark")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "total", F.sum("change").over(Window.partitionBy("series").orderBy("mark"))
        )
        .groupBy("mark")
        .pivot("series", series_names)
        .sum("total")
        .orderBy("mark")
    )


def _select_sequenced_requests(requests: DataFrame, *request_types: str) -> DataFrame:
    sort_key = F.struct("ts", "request_id").alias("turn")
    filtered = requests.filter(F.col("request_type").isin(*request_types))
    return filtered.select("session_id", "request_type", "target_id", sort_key)


def _expand_targets_to_rooms(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Replace ``target_id`` with ``room_id``, expanding building targets to one row per room."""
    targeted = requests.filter(F.col("target_id") != "")
    is_building_request = F.col("request_type") == "subscribe.building"
    building_rooms = rooms.select(F.col("building_id").alias("target_id"), "room_id")
    return union_all(
        [
            targeted.filter(~is_building_request).withColumnRenamed(
                "target_id", "room_id"
            ),
            targeted.filter(is_building_request)
            .distinct()
            .join(building_rooms, "target_id")
            .drop("target_id"),
        ]
    )


def _with_span_end(
    requests: DataFrame, keys: Sequence[str], stop_type: str
) -> DataFrame:
    """Set ``end`` to the ``turn`` of the group's next stop request and drop the stop requests.

    An existing ``end`` is kept if it is earlier.
    """
    is_stop = F.col("request_type") == stop_type
    latest_first = [F.desc("turn.ts"), F.desc("turn.request_id")]
    with_next_stop = with_running_aggregate(
        requests, keys, latest_first, F.min, F.when(is_stop, F.col("turn")), "stop"
    )
    end = F.least("end", "stop") if "end" in requests.columns else F.col("stop")
    return with_next_stop.filter(~is_stop).withColumn("end", end).drop("stop")


def _spans(start_requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a group's requests with the same ``end`` into one span, starting at the earliest."""
    spans = start_requests.groupBy(*keys, "end").agg(F.min("turn.ts").alias("since"))
    return spans.select(*keys, "since", F.col("end.ts").alias("until"))


def _filter_after_last_stop(
    requests: DataFrame, stop_requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the requests after their group's last stop request, or all of them if it has none."""
    last_stops = stop_requests.groupBy(*keys).agg(F.max("turn").alias("stop"))
    is_after_stop = F.col("stop").isNull() | (F.col("turn") > F.col("stop"))
    return (
        null_safe_join(requests, last_stops, keys, "left")
        .filter(is_after_stop)
        .drop("stop")
    )
