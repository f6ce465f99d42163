SELECT *, window_start + INTERVAL 5 SECOND AS ts, {verdict} AS anomaly_type
FROM (
    SELECT window_start, room_id, building_id, sensor_type,
           avg(raw_value) AS avg_value, min(raw_value) AS min_value, max(raw_value) AS max_value,
           count(*) AS sample_count
    FROM {placed_events}
    GROUP BY ALL
)
