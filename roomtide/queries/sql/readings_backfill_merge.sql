WITH replayed AS (FROM {windows} WHERE building_id IS NOT NULL)
SELECT ts, room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count,
       anomaly_type IS NOT NULL AS anomaly_flag, anomaly_type,
       CASE WHEN EXISTS (
           FROM sensor_readings s
           WHERE s.ts = n.ts AND s.room_id = n.room_id
             AND s.building_id = n.building_id AND s.sensor_type = n.sensor_type
       ) THEN 'replaced' ELSE 'inserted' END AS origin
FROM replayed n
UNION ALL
SELECT ts, room_id, building_id, sensor_type, avg_value, min_value, max_value, sample_count,
       anomaly_flag, anomaly_type, 'stored'
FROM sensor_readings ANTI JOIN replayed USING (ts, room_id, building_id, sensor_type)
