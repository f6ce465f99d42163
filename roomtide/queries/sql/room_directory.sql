SELECT row_number() OVER (ORDER BY building_id, floor, name, room_id) AS seq,
       room_id, name, building_id, floor, capacity, room_type, sensors,
       coalesce(len(sensors), 0)::INTEGER AS sensor_count
FROM rooms
