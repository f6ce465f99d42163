SELECT message_id, sensor_id, building_id, floor, room_id, sensor_type, raw_value, unit, ts, quality
FROM {sensor_events}
