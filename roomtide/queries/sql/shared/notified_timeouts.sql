WITH reports AS (
    SELECT msg_key, received_at, message_id, body ->> 'room_id' AS room_id
    FROM {parsed_messages}
    WHERE topic = 'node.heartbeat' AND (body ->> 'room_id') IS NOT NULL
), due AS (
    FROM {timeouts} WHERE detected_at <= {as_of}
), last_turns AS (
    SELECT node_id, last_seen, request_type, user_role
    FROM due JOIN user_requests ON ts <= detected_at AND request_type IN ('connect', 'disconnect')
    QUALIFY row_number() OVER (
        PARTITION BY node_id, last_seen, session_id ORDER BY ts DESC, request_id DESC
    ) = 1
)
SELECT *,
       (SELECT room_id FROM reports WHERE msg_key = node_id AND received_at <= last_seen
        ORDER BY received_at DESC, message_id DESC LIMIT 1) AS room_id,
       (SELECT count(*) FROM last_turns t
        WHERE t.node_id = due.node_id AND t.last_seen = due.last_seen
          AND request_type = 'connect' AND user_role = 'admin') AS admins_notified
FROM due
