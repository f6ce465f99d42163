SELECT building_id, name,
       (SELECT count(*) FROM rooms WHERE building_id = b.building_id) AS rooms_deleted,
       (SELECT count(*) FROM alerts JOIN rooms USING (room_id)
        WHERE building_id = b.building_id) AS alerts_deleted,
       (SELECT count(*) FROM ml_predictions JOIN rooms USING (room_id)
        WHERE building_id = b.building_id) AS predictions_deleted
FROM buildings b
WHERE building_id IN (
    SELECT target_id FROM user_requests
    WHERE request_type = 'delete.building' AND user_role = 'admin'
)
