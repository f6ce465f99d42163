SELECT room_id,
       row_number() OVER (
           PARTITION BY room_id
           ORDER BY ts, avg_value NULLS FIRST, min_value NULLS FIRST, max_value NULLS FIRST,
                    anomaly_flag NULLS FIRST
       ) AS seq,
       ts, sensor_type, avg_value, min_value, max_value, anomaly_flag
FROM sensor_readings
WHERE sensor_type = 'occupancy' AND ts >= {as_of} - INTERVAL 24 HOUR
