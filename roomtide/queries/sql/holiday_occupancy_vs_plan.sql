SELECT holiday_date, room_type, count(*) AS reading_count, count(DISTINCT r.room_id) AS room_count,
       avg(avg_value / capacity) AS measured_share, planned_share
FROM sensor_readings r
JOIN {holiday_rooms} h ON h.room_id = r.room_id AND holiday_date = (ts AT TIME ZONE 'UTC')::DATE
WHERE sensor_type = 'occupancy' AND avg_value IS NOT NULL AND capacity > 0
GROUP BY ALL
