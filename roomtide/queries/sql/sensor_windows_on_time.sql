SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end,
       room_id, building_id, sensor_type,
       avg(raw_value) AS avg_value, min(raw_value) AS min_value, max(raw_value) AS max_value,
       count(*) AS sample_count
FROM (
    SELECT DISTINCT payload, window_start, room_id, building_id, sensor_type, raw_value
    FROM {placed_events}
    WHERE abs(epoch_us(ts) - epoch_us(received_at)) <= 600000000
)
GROUP BY ALL
