"""Table and payload schemas, and the allowed values for their columns."""

TABLE_SCHEMAS = {
    "broker_messages": """
        message_id bigint, topic string, topic_partition int, msg_key string,
        received_at timestamp, payload string""",
    "sensor_readings": """
        ts timestamp, room_id string, building_id string, sensor_type string,
        avg_value double, min_value double, max_value double,
        anomaly_flag boolean, anomaly_type string, sample_count int,
        window_start timestamp, window_end timestamp, created_at timestamp""",
    "buildings": """
        building_id string, name string, floors int, address string,
        latitude double, longitude double, description string, created_at timestamp""",
    "rooms": """
        room_id string, name string, building_id string, floor int, capacity int,
        room_type string, sensors array<string>, weekend_active boolean, has_hvac boolean,
        created_at timestamp""",
    "academic_terms": """
        term_id string, term_name string, term_type string, term_year int,
        start_date date, end_date date, description string""",
    "public_holidays": """
        holiday_date date, holiday_id string, name string, description string,
        occupancy_classroom double, occupancy_lab double, occupancy_library double,
        occupancy_canteen double, occupancy_office double, occupancy_auditorium double,
        occupancy_hostel double, occupancy_outdoor double, occupancy_other double""",
    "calendar_events": """
        event_id string, event_type string, event_name string, event_category string,
        start_date date, end_date date, start_time string, end_time string,
        venue_ids array<string>, occupancy_factor_min double, occupancy_factor_max double,
        frequency string, probability double, is_deterministic boolean, description string""",
    "alerts": """
        alert_id string, room_id string, severity string, anomaly_type string, message string,
        triggered_at timestamp, resolved boolean, resolved_at timestamp,
        resolution_note string, created_at timestamp""",
    "ml_predictions": """
        prediction_id string, ts timestamp, room_id string, prediction_type string,
        predicted_value double, confidence double, model_version string,
        valid_until timestamp, created_at timestamp""",
    "user_requests": """
        request_id bigint, ts timestamp, session_id string, user_role string,
        request_type string, target_id string, sensor_type string,
        range_start timestamp, range_end timestamp, note string""",
    "energy_raw": """
        row_id bigint, ts timestamp, building_id string, building_type string,
        activity_type string, active_events string, holiday_name string,
        is_weekend int, is_holiday int, is_exam_period int, room_count int, total_capacity int,
        outdoor_temp_c double, total_energy_kwh double""",
    "congestion_raw": """
        row_id bigint, dataset string, ts timestamp, building_id string, room_id string,
        room_type string, sensor_type string, activity_type string, active_events string,
        holiday_name string, is_weekend int, is_holiday int, is_exam_period int, capacity int,
        avg_value double, min_value double, max_value double, stddev_value double,
        sum_avg double, sample_count int""",
}

# Schemas of the JSON payloads on the broker topics.
SENSOR_PAYLOAD_SCHEMA = """
    sensor_id string, building_id string, floor int, room_id string, sensor_type string,
    value double, unit string, timestamp_ms bigint, quality double"""
DEVICE_PAYLOAD_SCHEMA = """
    schema string, readingId string, nodeId string, buildingId string, roomId string,
    type string, value double, unit string, ts bigint, error string"""
HEARTBEAT_PAYLOAD_SCHEMA = """
    room_id string, firmware_version string, signal_strength int, uptime_seconds bigint"""
ROOM_UPDATE_PAYLOAD_SCHEMA = """
    room_id string, building_id string, sensor_type string,
    avg_value double, min_value double, max_value double, sample_count int,
    anomaly_flag boolean, anomaly_type string, window_start timestamp, window_end timestamp"""

# Schema of a room update delivered to a single dashboard session.
DELIVERY_SCHEMA = """
    session_id string, room_id string, sensor_type string, ts timestamp, avg_value double,
    anomaly_flag boolean, published_at timestamp"""

SENSOR_TOPICS = ("sensor.raw", "sensor.processed")
HEARTBEAT_TOPIC = "node.heartbeat"
DEVICE_FORMAT = "SensorReading/v1"

# Composite key of a reading: one window for one sensor.
READING_KEY = ("ts", "room_id", "building_id", "sensor_type")

# Allowed values for rooms.room_type, alerts.severity and calendar_events.event_type.
ROOM_TYPES = (
    "classroom",
    "lab",
    "library",
    "canteen",
    "office",
    "auditorium",
    "hostel",
    "server_room",
    "outdoor",
    "restroom",
    "other",
)
SEVERITIES = ("INFO", "WARNING", "CRITICAL")
EVENT_TYPES = ("holiday", "exam_period", "reading_week", "break", "special_event")

PREDICTION_TYPES = ("energy", "occupancy")

# Default values for columns that are missing when a room is registered.
ROOM_DEFAULTS = {
    "capacity": 30,
    "room_type": "classroom",
    "sensors": ["occupancy", "temperature", "energy"],
    "weekend_active": False,
    "has_hvac": True,
}
