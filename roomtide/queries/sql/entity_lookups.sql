SELECT DISTINCT request_id, request_type, target_id,
       coalesce(b.building_id, r.room_id, a.alert_id) IS NOT NULL AS found,
       coalesce(b.name, r.name, a.message) AS label,
       coalesce(r.building_id, a.room_id) AS parent_id
FROM user_requests
LEFT JOIN buildings b ON b.building_id = if(request_type = 'get.building', target_id, NULL)
LEFT JOIN rooms r ON r.room_id = if(request_type = 'get.room', target_id, NULL)
LEFT JOIN alerts a ON a.alert_id = if(request_type = 'get.alert', lower(target_id), NULL)
WHERE request_type IN ('get.building', 'get.room', 'get.alert')
