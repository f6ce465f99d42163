SELECT session_id, room_id, sensor_type, ts, avg_value, anomaly_flag, created_at AS published_at
FROM (
    SELECT DISTINCT session_id, r.*
    FROM (SELECT *, row_number() OVER () AS update_no FROM sensor_readings) r
    JOIN {subscriptions} s ON s.room_id = r.room_id
    WHERE since <= created_at AND (until IS NULL OR until > created_at)
)
