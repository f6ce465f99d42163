SELECT calendar_date, term_id, term_name, occupancy_factor
FROM {day_factors}
JOIN academic_terms ON calendar_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY calendar_date ORDER BY start_date, term_id) = 1
