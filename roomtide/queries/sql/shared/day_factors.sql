SELECT calendar_date, min(event_id) AS event_id, count(event_id) AS event_count,
       coalesce(first((occupancy_factor_min + occupancy_factor_max) / 2 ORDER BY event_id), 1.0)
           AS occupancy_factor
FROM (SELECT DATE '2025-09-01' + range::INTEGER AS calendar_date FROM range(365))
LEFT JOIN calendar_events ON calendar_date BETWEEN start_date AND end_date
GROUP BY calendar_date
