SELECT room_id, building_id, sensor_type, anomaly_type, 'CRITICAL' AS severity,
       'Anomaly detected for ' || sensor_type || ' in ' || room_id AS message, ts AS triggered_at
FROM {windows}
WHERE anomaly_type IS NOT NULL
