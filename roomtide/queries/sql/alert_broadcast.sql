SELECT session_id, count(alert_id) AS alerts_received,
       count(*) FILTER (severity = 'CRITICAL') AS critical_received,
       min(created_at) AS first_alert_at, max(created_at) AS last_alert_at
FROM (SELECT DISTINCT session_id FROM user_requests)
LEFT JOIN {connections} USING (session_id)
LEFT JOIN alerts ON since <= created_at AND created_at < coalesce(until, 'infinity')
GROUP BY session_id
