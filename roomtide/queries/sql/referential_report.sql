SELECT reference_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'rooms.building_id', building_id FROM rooms ANTI JOIN buildings USING (building_id)
    UNION ALL
    SELECT 'sensor_readings.building_id', building_id
    FROM sensor_readings ANTI JOIN buildings USING (building_id)
    UNION ALL
    SELECT 'alerts.room_id', room_id FROM alerts ANTI JOIN rooms USING (room_id)
    UNION ALL
    SELECT 'ml_predictions.room_id', room_id FROM ml_predictions ANTI JOIN rooms USING (room_id)
    UNION ALL
    SELECT 'sensor_readings.room_id', room_id FROM sensor_readings ANTI JOIN rooms USING (room_id)
    UNION ALL
    SELECT 'calendar_events.venue_ids', venue
    FROM (SELECT unnest(list_distinct(venue_ids)) AS venue FROM calendar_events)
    WHERE venue NOT IN (SELECT room_id FROM rooms UNION SELECT building_id FROM buildings)
) dangling(reference_name, missing_id)
GROUP BY ALL
