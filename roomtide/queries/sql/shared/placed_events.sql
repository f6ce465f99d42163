SELECT e.* REPLACE (coalesce(e.building_id, r.building_id) AS building_id),
       r.room_type,
       r.room_id IS NOT NULL AS room_known,
       make_timestamptz((timestamp_ms - (timestamp_ms % 5000 + 5000) % 5000) * 1000) AS window_start
FROM {sensor_events} e
LEFT JOIN rooms r ON r.room_id = e.room_id
