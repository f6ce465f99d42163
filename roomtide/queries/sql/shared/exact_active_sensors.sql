SELECT sensor_type, time_bucket(INTERVAL 15 MINUTE, received_at) AS period_start,
       count(*) AS event_count,
       count(DISTINCT sensor_id) AS sensor_count, count(DISTINCT room_id) AS room_count
FROM {sensor_events}
GROUP BY ALL
ORDER BY ALL
