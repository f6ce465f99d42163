SELECT mark,
       (SELECT count(*) FROM {connections}
        WHERE since <= mark AND (until IS NULL OR until > mark)) AS connected_sessions,
       (SELECT count(*) FROM sensor_readings WHERE created_at <= mark) AS updates_total,
       (SELECT count(*) FROM alerts WHERE created_at <= mark) AS alerts_total,
       (SELECT count(*) FROM {timeouts} WHERE detected_at <= mark) AS offline_total
FROM (SELECT {as_of} - to_minutes(range) AS mark FROM range(181))
