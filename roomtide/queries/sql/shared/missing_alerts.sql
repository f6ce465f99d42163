SELECT DISTINCT room_id, sensor_type, anomaly_type, ts AS triggered_at, 'CRITICAL' AS severity,
       'Anomaly detected for ' || sensor_type || ' in ' || room_id AS message, false AS resolved
FROM sensor_readings r SEMI JOIN rooms USING (room_id)
WHERE anomaly_flag AND NOT EXISTS (
    FROM alerts a
    WHERE a.room_id = r.room_id AND a.triggered_at = r.ts
      AND a.anomaly_type IS NOT DISTINCT FROM r.anomaly_type
)
