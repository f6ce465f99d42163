WITH added AS (
    SELECT room_id, building_id, received_at
    FROM {sensor_events}
    WHERE floor IS NOT NULL
      AND building_id IN (SELECT building_id FROM buildings)
      AND room_id NOT IN (SELECT room_id FROM rooms)
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY received_at, message_id) = 1
)
SELECT message_id, ts, e.room_id, coalesce(e.building_id, r.building_id, a.building_id) AS building_id,
       sensor_type, raw_value,
       CASE WHEN a.room_id IS NOT NULL THEN 'classroom' ELSE r.room_type END AS room_type,
       CASE
           WHEN r.room_id IS NOT NULL THEN 'initial'
           WHEN a.room_id IS NOT NULL THEN 'added'
           ELSE 'unknown'
       END AS room_source,
       a.received_at AS registered_at
FROM {sensor_events} e
LEFT JOIN rooms r ON r.room_id = e.room_id
LEFT JOIN added a ON a.room_id = e.room_id AND a.received_at < e.received_at
