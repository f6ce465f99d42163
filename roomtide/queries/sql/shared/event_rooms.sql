SELECT e.*, r.room_id, r.building_id, r.capacity
FROM calendar_events e
JOIN rooms r ON list_contains(venue_ids, r.room_id) OR list_contains(venue_ids, r.building_id)
