SELECT event_id, term_id, event_name, e.start_date, term_name,
       e.start_date BETWEEN t.start_date AND t.end_date AS in_term
FROM calendar_events e, academic_terms t
WHERE event_category = 'workshop' AND term_year = 2026
