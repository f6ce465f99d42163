SELECT severity_filter,
       row_number() OVER (
           PARTITION BY severity_filter ORDER BY triggered_at DESC NULLS FIRST, alert_id
       )::INTEGER AS seq,
       alert_id, room_id, severity, anomaly_type, message, triggered_at, resolved
FROM alerts, unnest(['all', 'info', 'warning', 'critical']) filters(severity_filter)
WHERE severity_filter = 'all' OR severity = upper(severity_filter)
QUALIFY seq <= 50
