SELECT building_id, sensor_type, list(avg_value ORDER BY avg_value) AS means
FROM sensor_readings
WHERE avg_value IS NOT NULL
GROUP BY ALL
