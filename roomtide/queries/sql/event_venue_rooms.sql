SELECT event_id, room_id, building_id, capacity,
       if(list_contains(venue_ids, room_id), 'room', 'building') AS matched_by
FROM {event_rooms}
