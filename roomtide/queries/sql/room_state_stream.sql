SELECT room_id, sensor_type, ts, avg_value, min_value, max_value, sample_count, anomaly_type,
       max(ts) OVER (PARTITION BY room_id) AS last_updated
FROM {windows}
QUALIFY row_number() OVER (
    PARTITION BY room_id, sensor_type ORDER BY ts DESC, building_id DESC NULLS LAST
) = 1
