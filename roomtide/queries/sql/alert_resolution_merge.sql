WITH firsts AS (
    SELECT lower(target_id) AS named, request_id, ts, note
    FROM user_requests
    WHERE request_type = 'resolve.alert' AND user_role = 'admin'
    QUALIFY row_number() OVER (PARTITION BY named ORDER BY ts, request_id) = 1
)
SELECT alert_id, room_id, severity,
       if(request_id IS NULL, resolved, true) AS resolved,
       if(request_id IS NULL, resolved_at, ts) AS resolved_at,
       if(request_id IS NULL, resolution_note, note) AS resolution_note,
       request_id AS applied_request_id
FROM alerts LEFT JOIN firsts ON named = alert_id AND NOT resolved
