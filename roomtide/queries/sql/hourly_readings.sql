SELECT room_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, sensor_type,
       avg(avg_value) AS value_avg, min(min_value) AS value_min, max(max_value) AS value_max,
       count(*) AS sample_count,
       (count(*) FILTER (anomaly_flag) > 0)::INTEGER AS anomalies_detected
FROM sensor_readings
GROUP BY ALL
