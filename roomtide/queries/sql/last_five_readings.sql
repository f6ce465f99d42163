SELECT room_id,
       row_number() OVER (
           PARTITION BY room_id
           ORDER BY ts DESC, created_at DESC, sensor_type DESC, avg_value DESC, min_value DESC,
                    max_value DESC, anomaly_flag DESC
       )::INTEGER AS seq,
       sensor_type, ts, avg_value, min_value, max_value, anomaly_flag
FROM sensor_readings
QUALIFY seq <= 5
