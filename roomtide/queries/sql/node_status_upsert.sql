WITH beats AS (
    SELECT msg_key AS node_id, * FROM {parsed_messages}
    WHERE topic = 'node.heartbeat' AND msg_key IS NOT NULL
), reports AS (
    SELECT node_id, body FROM beats
    WHERE (body ->> 'room_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT node_id, body ->> 'room_id' AS room_id, last_heartbeat,
       last_heartbeat > {as_of} - INTERVAL 15 MINUTE AS is_online,
       body ->> 'firmware_version' AS firmware_version,
       CASE WHEN json_type(body, 'signal_strength') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'signal_strength' AS INTEGER) END AS signal_strength,
       CASE WHEN json_type(body, 'uptime_seconds') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'uptime_seconds' AS BIGINT) END AS uptime_seconds
FROM (SELECT node_id, max(received_at) AS last_heartbeat FROM beats GROUP BY node_id)
LEFT JOIN reports USING (node_id)
