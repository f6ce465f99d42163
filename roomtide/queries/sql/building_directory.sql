SELECT row_number() OVER (ORDER BY b.name, building_id) AS seq,
       building_id, b.name, floors, address, count(room_id) AS room_count,
       coalesce(list(room_id ORDER BY floor, r.name, room_id) FILTER (room_id IS NOT NULL), [])
           AS room_ids
FROM buildings b LEFT JOIN rooms r USING (building_id)
GROUP BY building_id, b.name, floors, address
