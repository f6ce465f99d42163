WITH staying AS (
    FROM calendar_events
    WHERE start_date <= end_date AND (occupancy_factor_min > occupancy_factor_max) IS NOT TRUE
    QUALIFY event_id = min(event_id) OVER (PARTITION BY event_name, start_date)
)
SELECT event_id, term_id, term_name, event_name, event_category, e.start_date, e.end_date,
       CASE WHEN is_deterministic
            THEN md5(event_category || strftime(e.start_date, '|%Y|%m%d')) END AS seed_key
FROM staying e
JOIN academic_terms t ON e.start_date BETWEEN t.start_date AND t.end_date
