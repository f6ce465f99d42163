SELECT ts, room_id, building_id, sensor_type, avg_value, anomaly_type
FROM sensor_readings
WHERE anomaly_flag AND ts >= {as_of} - INTERVAL 1 HOUR
ORDER BY ts DESC
