SELECT ts, room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count,
       anomaly_type IS NOT NULL AS anomaly_flag, anomaly_type, window_start, ts AS window_end
FROM {windows}
