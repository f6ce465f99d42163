SELECT * EXCLUDE (created_at), false AS inserted FROM rooms
UNION ALL
SELECT room_id, room_id, building_id, floor, 30, 'classroom',
       ['occupancy', 'temperature', 'energy'], false, true, true
FROM {sensor_events}
WHERE floor IS NOT NULL
  AND building_id IN (SELECT building_id FROM buildings)
  AND room_id NOT IN (SELECT room_id FROM rooms)
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY received_at, message_id) = 1
