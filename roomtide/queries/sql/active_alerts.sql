SELECT alert_id, room_id, severity, anomaly_type, message, triggered_at,
       trunc((epoch_us({as_of}) - epoch_us(triggered_at)) / 60000000)::BIGINT AS duration_minutes
FROM alerts
WHERE NOT resolved
ORDER BY triggered_at DESC NULLS FIRST
