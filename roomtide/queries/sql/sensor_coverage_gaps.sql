SELECT DISTINCT room_id, building_id, sensor_type, hour_start
FROM (SELECT room_id, building_id, unnest(sensors) AS sensor_type FROM rooms) d,
     (SELECT {as_of} - to_hours(range) AS hour_start FROM range(1, 25))
WHERE sensor_type IS NOT NULL AND NOT EXISTS (
    FROM sensor_readings r
    WHERE r.room_id = d.room_id AND r.sensor_type = d.sensor_type
      AND time_bucket(INTERVAL 1 HOUR, ts) = hour_start
)
