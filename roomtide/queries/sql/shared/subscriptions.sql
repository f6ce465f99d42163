-- Every subscription to a room, with the time of the first later request that ends it.
WITH starts AS (
    SELECT session_id, ts, request_id, target_id AS room_id
    FROM user_requests
    WHERE request_type = 'subscribe.room' AND target_id <> ''
    UNION
    SELECT session_id, ts, request_id, room_id
    FROM user_requests JOIN rooms ON building_id = target_id
    WHERE request_type = 'subscribe.building'
)
SELECT session_id, room_id, ts AS since, (
    SELECT min(q.ts)
    FROM user_requests q
    WHERE q.session_id = s.session_id
      AND (q.ts, q.request_id) > (s.ts, s.request_id)
      AND (q.request_type = 'disconnect'
           OR q.request_type = 'unsubscribe.room' AND q.target_id = s.room_id)
) AS until
FROM starts s
