SELECT room_id, sensor_type, building_id, ts, avg_value, anomaly_flag, anomaly_type
FROM sensor_readings
QUALIFY row_number() OVER (
    PARTITION BY room_id, sensor_type
    ORDER BY ts DESC, created_at DESC, building_id DESC, avg_value DESC, anomaly_flag DESC,
             anomaly_type DESC
) = 1
