SELECT session_id, room_id, min(since) AS following_since
FROM {subscriptions}
WHERE until IS NULL
GROUP BY ALL
