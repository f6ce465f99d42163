"""Small test tables covering the edge cases that the schemas allow.

Values are drawn from small pools, so ties, duplicates and boundary values are common, and the data
is skewed toward one room and one session. All data, including the malformed payloads, is synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from roomtide.plans.calendar import HOLIDAY_SHARE_TYPES
from tests.rows import time_at

ROOMS = ["hall", "Hall", "café", "lab 1", "stack", "empty", "b2", "orphan"]
REFERENCED_ROOMS = (
    ["hall"] * 5 + [room for room in ROOMS if room != "empty"] + ["nowhere", ""]
)
BUILDINGS = ["b1", "b2", "Ä", "bare"]
SENSORS = (
    ["occupancy"] * 3 + ["energy"] * 2 + ["temperature", "humidity", "Energy", 'do"or']
)
SENSOR_VALUES = [-1.0, 0.0, 2.5, 15.0, 16.0, 30.0, 30.5, 90.0, 120.0, 121.0]
BOOLEANS = [True, False, None]
TEXT_CELLS = [
    "a",
    "A",
    " a",
    "é",
    "unknown",
    'x,"y"',
    "l1\nl2",
    "\\",
    "#",
    "",
    "NA",
    "null",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    '{"room_id":"hall"',
    '{"room_id":"hall"} x',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = RandomDataGenerator(seed)
    return {
        "buildings": generator.buildings(),
        "rooms": generator.rooms(),
        "broker_messages": generator.messages(900),
        "sensor_readings": generator.with_copies(generator.readings(900)),
        "academic_terms": generator.terms(),
        "public_holidays": generator.holidays(),
        "calendar_events": generator.events(60),
        "alerts": generator.alerts(260),
        "ml_predictions": generator.predictions(260),
        "user_requests": generator.with_copies(generator.requests(500)),
        "energy_raw": generator.export_lines(200),
        "congestion_raw": generator.export_lines(300),
    }


class RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def moment(self, *minutes_ago: int) -> datetime:
        """Return a timestamp at or very close to one of the time thresholds that the rules use."""
        minutes = self.choice(
            minutes_ago or (-5, 0, 0, 1, 2, 15, 60, 180, 720, 1440, 4000, 130320)
        )
        return time_at(
            minutes=-minutes, seconds=self.pick(0, 0, 0, 0, 5, -5, 1e-6, -1e-6, 0.5)
        )

    def day(self) -> date:
        return time_at(
            days=self.pick(-300, -91, -4, -3, -1, 0, 0, 1, 4, 5, 172, 173)
        ).date()

    def buildings(self) -> list[dict]:
        names = ["Main", "main"]
        return [
            {"building_id": key, "name": self.choice(names), "floors": 2}
            for key in BUILDINGS
        ]

    def rooms(self) -> list[dict]:
        room_types = [
            "canteen",
            "Lab",
            "canteen",
            "lab",
            "library",
            "office",
            None,
            "library",
        ]
        building_ids = ["b1", "b1", "b2", "b2", "Ä", "b1", "b1", "gone"]
        return [
            {
                "room_id": room_id,
                "name": self.pick("A", "a"),
                "building_id": building_id,
                "floor": self.pick(-1, 0),
                "capacity": 60 if room_id == "hall" else self.pick(-1, 0, 30, 120, 500),
                "room_type": room_type,
                "sensors": self.pick(
                    None, [], ["energy", None, "energy"], ["occupancy", "co2"]
                ),
                "has_hvac": self.choice(BOOLEANS),
            }
            for room_id, room_type, building_id in zip(
                ROOMS, room_types, building_ids, strict=True
            )
        ]

    def messages(self, count: int) -> list[dict]:
        rows: list[dict] = []
        for i in range(count):
            received_at = self.moment(0, 10, 15, 30, 45, 61, 120, 180, 200)
            topic = self.pick(
                *["sensor.raw"] * 5, "sensor.processed", "node.heartbeat", "other"
            )
            is_retry = rows and self.random() < 0.1
            rows.append(
                {
                    "message_id": count - i,
                    "topic": topic,
                    "topic_partition": self.pick(0, 1),
                    "msg_key": self.maybe(f"n{self.randrange(14)}"),
                    "received_at": received_at,
                    "payload": (
                        rows[-1]["payload"] if is_retry else self.payload(received_at)
                    ),
                }
            )
        return rows

    def payload(self, received_at: datetime) -> str | None:
        if self.random() < 0.1:
            return self.choice(MALFORMED_PAYLOADS)
        received_ms = round(received_at.timestamp() * 1000)
        event_ms = received_ms - self.pick(
            0, 0, 0, 1, 600_000, 600_001, -600_000, 10**8, received_ms + 1
        )
        room_id = self.choice(REFERENCED_ROOMS)
        building_id = self.pick("b1", "b1", "b2", "gone", None)
        body = {
            "value": self.choice(SENSOR_VALUES),
            "unit": "°C",
            "extra": {"value": 1, "room_id": "x"},
        }
        if self.random() < 0.15:
            body |= {
                "schema": "SensorReading/v1",
                "roomId": room_id,
                "buildingId": building_id,
                "ts": event_ms,
            }
            body |= {
                "type": self.choice(SENSORS),
                "error": self.pick(None, None, None, "", False),
            }
        else:
            body |= {
                "room_id": room_id,
                "building_id": building_id,
                "timestamp_ms": event_ms,
                "floor": 1,
            }
            body |= {
                "sensor_type": self.choice(SENSORS),
                "sensor_id": self.pick("s", "t", "", 7),
            }
            body |= {
                "quality": 1,
                "signal_strength": -self.randrange(90),
                "uptime_seconds": 2**40,
            }
        if self.random() < 0.3:
            field = self.choice(list(body))
            invalid_values = [True, 1.5] if field in ("timestamp_ms", "ts") else [2**31]
            body[field] = self.pick(None, "12", *invalid_values)
        return json.dumps(body, ensure_ascii=self.pick(True, False))

    def readings(self, count: int) -> list[dict]:
        return [
            {
                "ts": (ts := self.moment()),
                "room_id": self.choice(REFERENCED_ROOMS),
                "building_id": self.pick("b1", "b1", "B1"),
                "sensor_type": self.choice(SENSORS),
                "avg_value": self.maybe(self.choice(SENSOR_VALUES)),
                "min_value": self.maybe(self.choice(SENSOR_VALUES)),
                "max_value": self.maybe(self.choice(SENSOR_VALUES)),
                "anomaly_flag": self.choice(BOOLEANS),
                "anomaly_type": self.pick(None, "TEMP_HIGH", "OVERCAPACITY"),
                "sample_count": self.pick(None, 1, 5),
                "window_start": self.maybe(ts - timedelta(seconds=5)),
                "window_end": self.maybe(ts),
                "created_at": self.maybe(self.pick(ts, self.moment())),
            }
            for _ in range(count)
        ]

    def terms(self) -> list[dict]:
        day_ranges = [(-100, -4), (-3, 5), (-3, 0), (1, 1), (172, 400), (9, 8)]
        return [
            {
                "term_id": f"t{9 - i}",
                "term_name": f"Term {i}",
                "term_type": "semester",
                "term_year": 2025 + i % 2,
                "start_date": time_at(days=start_offset).date(),
                "end_date": time_at(days=end_offset).date(),
            }
            for i, (start_offset, end_offset) in enumerate(day_ranges)
        ]

    def holidays(self) -> list[dict]:
        return [
            {
                "holiday_date": time_at(days=days).date(),
                "holiday_id": key,
                "name": f"Day {days}",
            }
            | {
                f"occupancy_{kind}": self.pick(None, 0.0, 0.25, 1.0)
                for kind in HOLIDAY_SHARE_TYPES
            }
            for days, key in [(0, "h1"), (-1, "h1"), (40, "h2")]
        ]

    def events(self, count: int) -> list[dict]:
        times = [
            None,
            None,
            "00:00:00",
            "11:00:00",
            "11:59:59",
            "12:00:00",
            "24:00:00",
            "9:30",
        ]
        venues = [*ROOMS, *BUILDINGS, "gone", "nowhere", None]
        return [
            {
                "event_id": f"e{i * 37 % count}",
                "event_type": self.pick("special_event", "break", "Break"),
                "event_name": self.pick("Fair", "fair", "Gala"),
                "event_category": self.pick(None, "workshop", "Workshop", "é", "a,b"),
                "start_date": self.day(),
                "end_date": max(self.day(), self.day()),
                "start_time": self.choice(times),
                "end_time": self.choice(times),
                "venue_ids": self.maybe(self.choices(venues, k=self.randrange(5))),
                "occupancy_factor_min": self.maybe(self.pick(0.0, 0.5, 1.0)),
                "occupancy_factor_max": self.maybe(self.pick(0.5, 1.0, 2.0)),
                "is_deterministic": self.choice(BOOLEANS),
            }
            for i in range(count)
        ]

    def alerts(self, count: int) -> list[dict]:
        return [
            {
                "alert_id": f"a{i}",
                "room_id": self.choice(REFERENCED_ROOMS),
                "severity": self.pick("INFO", "WARNING", "CRITICAL", "critical"),
                "anomaly_type": self.pick(None, "TEMP_HIGH"),
                "message": self.maybe("too warm"),
                "triggered_at": self.maybe(self.moment()),
                "resolved": self.choice(BOOLEANS),
                "resolved_at": self.maybe(self.moment()),
                "resolution_note": self.maybe("aired"),
                "created_at": self.maybe(self.moment()),
            }
            for i in range(count)
        ]

    def predictions(self, count: int) -> list[dict]:
        return [
            {
                "prediction_id": f"p{i}",
                "ts": self.moment(),
                "room_id": self.choice(REFERENCED_ROOMS),
                "prediction_type": self.pick("energy", "occupancy", "Energy", "all"),
                "predicted_value": self.choice(SENSOR_VALUES),
                "confidence": 0.5,
                "model_version": self.maybe("m1") if i else "lonely",
                "valid_until": max(self.moment(), self.moment()),
            }
            for i in range(count)
        ]

    def requests(self, count: int) -> list[dict]:
        request_types = [
            "connect",
            "disconnect",
            "get.range",
            "resolve.alert",
            "delete.building",
        ]
        request_types += ["get.building", "get.room", "get.alert", "subscribe.building"]
        request_types += [
            "subscribe.room",
            "subscribe.room",
            "unsubscribe.room",
            "unsubscribe.room",
        ]
        targets = {
            "building": ["b2", "Ä", "bare", "B1", "gone", ""],
            "alert": [f"{prefix}{i}" for prefix in ("a", "A", " a") for i in range(9)],
        }
        return [
            {
                "request_id": i,
                "ts": self.moment(0, 1, 2, 15, 60, 180, 300),
                "session_id": self.pick(
                    "bot", f"s{self.randrange(20)}", f"s{self.randrange(20)}"
                ),
                "user_role": self.pick("admin", "admin", "Admin", None),
                "request_type": (request_type := self.choice(request_types)),
                "target_id": self.maybe(
                    self.choice(
                        targets.get(request_type.split(".")[-1], REFERENCED_ROOMS)
                    )
                ),
                "sensor_type": self.pick(None, "occupancy"),
                "range_start": self.maybe(self.moment()),
                "range_end": self.maybe(self.moment()),
                "note": self.maybe(f"note {i}"),
            }
            for i in range(count)
        ]

    def export_lines(self, count: int) -> list[dict]:
        string_columns = [
            "building_id",
            "building_type",
            "room_id",
            "room_type",
            "sensor_type",
        ]
        string_columns += ["activity_type", "active_events", "holiday_name"]
        int_columns = [
            "is_weekend",
            "is_exam_period",
            "room_count",
            "total_capacity",
            "capacity",
        ]
        float_columns = [
            "outdoor_temp_c",
            "total_energy_kwh",
            "avg_value",
            "min_value",
            "max_value",
        ]
        rows = [
            {"row_id": i, "dataset": self.pick("canteen", "library", "Canteen")}
            | {
                "ts": self.maybe(time_at(minutes=-210 * self.randrange(4000))),
                "is_holiday": 0,
            }
            | {name: self.choice(TEXT_CELLS) for name in string_columns}
            | {name: self.maybe(self.pick(0, 1, 2)) for name in int_columns}
            | {
                name: self.pick(None, math.nan, -400.0, 900.0, *SENSOR_VALUES)
                for name in float_columns
            }
            for i in range(count)
        ]
        constant_target = {"avg_value": 0.1}
        return [
            row | constant_target if row["dataset"] == "library" else row
            for row in rows
        ]
