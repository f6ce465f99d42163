SELECT request_id, session_id, room_id, r.sensor_type, r.ts AS reading_ts, avg_value, anomaly_flag
FROM user_requests q
JOIN sensor_readings r ON room_id = target_id AND created_at <= q.ts
WHERE request_type = 'subscribe.room' AND target_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY request_id, r.sensor_type
    ORDER BY r.ts DESC, created_at DESC, avg_value DESC, anomaly_flag DESC
) = 1
