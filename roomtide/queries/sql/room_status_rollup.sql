WITH newest AS (
    SELECT * EXCLUDE (building_id)
    FROM sensor_readings
    QUALIFY row_number() OVER (
        PARTITION BY room_id, sensor_type
        ORDER BY ts DESC, created_at DESC, avg_value DESC, min_value DESC, max_value DESC,
                 anomaly_flag DESC, anomaly_type DESC
    ) = 1
)
SELECT room_id, name AS room_name, building_id, capacity,
       coalesce(
           list(struct_pack(sensor_type, avg_value, min_value, max_value, ts) ORDER BY sensor_type)
               FILTER (ts IS NOT NULL),
           []
       ) AS sensors,
       count(*) FILTER (n.anomaly_flag) > 0 AS anomaly_flag,
       last(anomaly_type ORDER BY sensor_type) FILTER (n.anomaly_flag) AS anomaly_type,
       max(ts) AS last_updated,
       if(bool_or(n.anomaly_flag), 'CRITICAL', 'OK') AS status
FROM rooms LEFT JOIN newest n USING (room_id)
GROUP BY room_id, name, building_id, capacity
