SELECT rooms.building_id, room_id, sensor_type,
       avg(r.avg_value) AS avg_value, min(r.avg_value) AS min_value, max(r.avg_value) AS max_value,
       max(ts) AS last_updated, bool_or(anomaly_flag) AS has_anomaly
FROM sensor_readings r JOIN rooms USING (room_id)
WHERE ts >= {as_of} - INTERVAL 1 HOUR
GROUP BY ALL
