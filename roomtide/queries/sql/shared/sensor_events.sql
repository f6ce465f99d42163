SELECT *, make_timestamptz(timestamp_ms * 1000) AS ts
FROM {sensor_messages}
WHERE room_id IS NOT NULL AND sensor_type IS NOT NULL
  AND raw_value IS NOT NULL AND timestamp_ms IS NOT NULL
