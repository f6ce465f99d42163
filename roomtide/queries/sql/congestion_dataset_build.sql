WITH half_hours AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, r.ts) AS ts, room_id, rooms.building_id, room_type,
           sensor_type, capacity,
           avg(r.avg_value) AS avg_value, min(r.avg_value) AS min_value,
           max(r.avg_value) AS max_value, stddev_samp(r.avg_value) AS stddev_value,
           sum(r.avg_value) AS sum_avg, count(*) AS sample_count,
           (r.ts AT TIME ZONE 'UTC')::DATE AS on_date
    FROM sensor_readings r JOIN rooms USING (room_id)
    WHERE sensor_type = 'occupancy' AND r.avg_value IS NOT NULL
      AND room_type IN ('canteen', 'library')
    GROUP BY ALL
), placed AS (
    SELECT *,
           (SELECT name FROM public_holidays WHERE holiday_date = on_date) AS holiday_name,
           (SELECT string_agg(DISTINCT event_category, ',' ORDER BY event_category)
            FROM {event_rooms} e
            WHERE e.room_id = h.room_id AND on_date BETWEEN start_date AND end_date) AS active_events,
           EXISTS (
               FROM calendar_events
               WHERE event_type = 'exam_period' AND on_date BETWEEN start_date AND end_date
                 AND (list_contains(venue_ids, h.room_id) OR list_contains(venue_ids, h.building_id))
           ) AS exam,
           EXISTS (FROM academic_terms WHERE on_date BETWEEN start_date AND end_date) AS in_term
    FROM half_hours h
)
SELECT row_number() OVER (ORDER BY ts, room_id) AS row_id, room_type AS dataset,
       ts, building_id, room_id, room_type, sensor_type,
       CASE
           WHEN holiday_name IS NOT NULL THEN 'holiday'
           WHEN exam THEN 'exam'
           WHEN NOT in_term THEN 'vacation'
           WHEN isodow(on_date) > 5 THEN 'weekend'
           ELSE 'teaching'
       END AS activity_type,
       active_events, holiday_name, (isodow(on_date) > 5)::INTEGER AS is_weekend,
       (holiday_name IS NOT NULL)::INTEGER AS is_holiday, exam::INTEGER AS is_exam_period,
       capacity, avg_value, min_value, max_value, stddev_value, sum_avg, sample_count
FROM placed
