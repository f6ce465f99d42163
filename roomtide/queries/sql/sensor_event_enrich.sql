SELECT message_id, ts, room_id, building_id, sensor_type, raw_value, room_type, room_known
FROM {placed_events}
