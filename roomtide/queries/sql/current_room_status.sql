WITH newest AS (
    FROM sensor_readings
    QUALIFY row_number() OVER (
        PARTITION BY room_id
        ORDER BY ts DESC, created_at DESC, sensor_type DESC, avg_value DESC, min_value DESC,
                 max_value DESC, anomaly_flag DESC, anomaly_type DESC
    ) = 1
)
SELECT room_id, rooms.name, rooms.building_id, floor, capacity, buildings.name AS building_name,
       sensor_type, avg_value, min_value, max_value, anomaly_flag, anomaly_type,
       ts AS last_reading_ts, if(anomaly_flag, 'CRITICAL', 'OK') AS status
FROM rooms
LEFT JOIN buildings USING (building_id)
LEFT JOIN newest USING (room_id)
