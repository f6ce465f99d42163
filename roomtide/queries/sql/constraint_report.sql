SELECT 'room_type' AS rule_name, count(*) AS checked, count(*) FILTER (
    coalesce(room_type, '') NOT IN ('classroom', 'lab', 'library', 'canteen', 'office',
        'auditorium', 'hostel', 'server_room', 'outdoor', 'restroom', 'other')
) AS violations FROM rooms
UNION ALL
SELECT 'alert_severity', count(*), count(*) FILTER (severity NOT IN ('INFO', 'WARNING', 'CRITICAL'))
FROM alerts
UNION ALL
SELECT 'alert_message', count(*), count(*) FILTER (message IS NULL) FROM alerts
UNION ALL
SELECT 'alert_state', count(*), count(*) FILTER (resolved = (resolved_at IS NULL)) FROM alerts
UNION ALL
SELECT 'term_dates', count(*), count(*) FILTER (start_date >= end_date) FROM academic_terms
UNION ALL
SELECT 'event_dates', count(*), count(*) FILTER (start_date > end_date) FROM calendar_events
UNION ALL
SELECT 'event_factors', count(*), count(*) FILTER (occupancy_factor_min > occupancy_factor_max)
FROM calendar_events
UNION ALL
SELECT 'event_type', count(*), count(*) FILTER (
    event_type NOT IN ('holiday', 'exam_period', 'reading_week', 'break', 'special_event')
) FROM calendar_events
UNION ALL
SELECT 'holiday_unique', count(*), count(*) FILTER (alike > 1)
FROM (
    SELECT greatest(
        count(*) OVER (PARTITION BY holiday_id), count(*) OVER (PARTITION BY holiday_date)
    ) AS alike
    FROM public_holidays
)
