SELECT *, 'heartbeat_timeout' AS reason
FROM {timeouts}
WHERE detected_at <= {as_of}
