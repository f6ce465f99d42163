SELECT 'buildings' AS table_name, count(*) AS row_count FROM buildings
UNION ALL SELECT 'rooms', count(*) FROM rooms
UNION ALL SELECT 'academic_terms', count(*) FROM academic_terms
UNION ALL SELECT 'public_holidays', count(*) FROM public_holidays
UNION ALL SELECT 'calendar_events', count(*) FROM calendar_events
UNION ALL SELECT 'alerts', count(*) FROM alerts
UNION ALL SELECT 'ml_predictions', count(*) FROM ml_predictions
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
