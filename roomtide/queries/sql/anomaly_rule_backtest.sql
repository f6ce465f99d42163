SELECT sensor_type, stored_type, fixed_type,
       CASE WHEN sensor_type <> 'occupancy' THEN fixed_type
            WHEN avg_value > coalesce(capacity, 120) THEN 'OVERCAPACITY' END AS capacity_type,
       count(*) AS row_count, count(DISTINCT room_id) AS room_count
FROM (SELECT *, anomaly_type AS stored_type, {verdict} AS fixed_type FROM sensor_readings)
LEFT JOIN rooms USING (room_id)
GROUP BY ALL
