-- Every connect request, until the session's next connect or disconnect.
SELECT session_id, ts AS since,
       lead(ts) OVER (PARTITION BY session_id ORDER BY ts, request_id) AS until
FROM (SELECT DISTINCT * FROM user_requests WHERE request_type IN ('connect', 'disconnect'))
QUALIFY request_type = 'connect'
