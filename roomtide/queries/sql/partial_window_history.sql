WITH events AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS published_at
    FROM {placed_events}
)
SELECT c.published_at, c.window_start + INTERVAL 5 SECOND AS ts,
       c.room_id, c.building_id, c.sensor_type,
       avg(raw_value) AS avg_value, min(raw_value) AS min_value, max(raw_value) AS max_value,
       count(*) AS sample_count
FROM (SELECT DISTINCT published_at, window_start, room_id, building_id, sensor_type FROM events) c
JOIN events e
  ON e.window_start = c.window_start AND e.room_id = c.room_id AND e.sensor_type = c.sensor_type
 AND e.building_id IS NOT DISTINCT FROM c.building_id AND e.published_at <= c.published_at
GROUP BY ALL
