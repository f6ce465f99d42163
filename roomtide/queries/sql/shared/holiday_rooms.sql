SELECT holiday_date, h.name AS holiday_name, room_id, room_type, capacity,
       CASE room_type
           WHEN 'classroom' THEN occupancy_classroom
           WHEN 'lab' THEN occupancy_lab
           WHEN 'library' THEN occupancy_library
           WHEN 'canteen' THEN occupancy_canteen
           WHEN 'office' THEN occupancy_office
           WHEN 'auditorium' THEN occupancy_auditorium
           WHEN 'hostel' THEN occupancy_hostel
           WHEN 'outdoor' THEN occupancy_outdoor
           ELSE occupancy_other
       END AS planned_share
FROM public_holidays h, rooms
