WITH beats AS (
    SELECT DISTINCT msg_key AS node_id, received_at
    FROM broker_messages
    WHERE topic = 'node.heartbeat' AND msg_key IS NOT NULL
)
SELECT node_id, received_at AS last_seen, received_at + INTERVAL 15 MINUTE AS detected_at
FROM beats b
WHERE NOT EXISTS (
    FROM beats later
    WHERE later.node_id = b.node_id
      AND later.received_at > b.received_at
      AND later.received_at <= b.received_at + INTERVAL 15 MINUTE
)
