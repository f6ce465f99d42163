SELECT room_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       avg(avg_value) AS occupancy_avg, max(avg_value) AS occupancy_peak, count(*) AS reading_count,
       avg(avg_value) / max(capacity) FILTER (capacity > 0) AS utilization
FROM sensor_readings LEFT JOIN rooms USING (room_id)
WHERE sensor_type = 'occupancy' AND avg_value IS NOT NULL
GROUP BY ALL
