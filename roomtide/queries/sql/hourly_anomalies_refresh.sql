SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, room_id, sensor_type,
       count(*) AS anomaly_count, max(anomaly_type) AS primary_anomaly_type
FROM sensor_readings
WHERE anomaly_flag AND ts > {as_of} - INTERVAL 24 HOUR
GROUP BY ALL
