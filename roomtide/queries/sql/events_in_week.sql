SELECT row_number() OVER (ORDER BY start_date, event_id) AS seq,
       event_id, event_type, event_name, event_category, start_date, end_date, start_time, end_time,
       venue_ids
FROM calendar_events
WHERE start_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-16'
