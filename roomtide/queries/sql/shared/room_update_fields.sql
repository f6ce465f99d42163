SELECT room_id, building_id, sensor_type, avg_value, min_value, max_value,
       coalesce(sample_count, 0) AS sample_count, coalesce(anomaly_flag, false) AS anomaly_flag,
       anomaly_type, window_start, window_end
FROM sensor_readings
