SELECT ts, room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count,
       anomaly_flag, anomaly_type, created_at, count(*) OVER same_window AS versions
FROM sensor_readings
WINDOW same_window AS (PARTITION BY ts, room_id, building_id, sensor_type)
QUALIFY row_number() OVER (
    same_window
    ORDER BY created_at DESC, sample_count DESC, avg_value DESC, min_value DESC, max_value DESC,
             anomaly_flag DESC, anomaly_type DESC
) = 1
