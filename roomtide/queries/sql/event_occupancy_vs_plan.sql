SELECT event_id, e.room_id, count(avg_value) AS reading_count, avg(avg_value) AS measured_avg,
       any_value(capacity * occupancy_factor_min) AS planned_min,
       any_value(capacity * occupancy_factor_max) AS planned_max,
       CASE
           WHEN reading_count = 0 THEN 'no_data'
           WHEN planned_min IS NULL OR planned_max IS NULL THEN 'no_plan'
           WHEN measured_avg < planned_min THEN 'below'
           WHEN measured_avg > planned_max THEN 'above'
           ELSE 'within'
       END AS verdict
FROM {event_rooms} e
LEFT JOIN (
    SELECT *, ts AT TIME ZONE 'UTC' AS utc FROM sensor_readings WHERE sensor_type = 'occupancy'
) r ON r.room_id = e.room_id
   AND utc::DATE BETWEEN start_date AND end_date
   AND (strftime(utc, '%H:%M:%S') >= start_time) IS NOT FALSE
   AND (strftime(utc, '%H:%M:%S') <= end_time) IS NOT FALSE
GROUP BY event_id, e.room_id
