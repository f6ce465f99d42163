SELECT message_id, topic, received_at,
       CASE
           WHEN NOT is_object THEN 'malformed'
           WHEN room_id IS NULL THEN 'no_room_id'
           WHEN sensor_type IS NULL THEN 'no_sensor_type'
           WHEN raw_value IS NULL THEN 'no_value'
           WHEN timestamp_ms IS NULL THEN 'no_timestamp'
       END AS reason,
       payload
FROM {sensor_messages}
WHERE reason IS NOT NULL
