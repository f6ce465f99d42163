WITH offers AS (
    SELECT 'buildings' AS table_name, count(*) AS offered, count(*) AS valid FROM buildings
    UNION ALL
    SELECT 'rooms', count(*), count(*) FILTER (
        building_id IN (SELECT building_id FROM buildings)
        AND room_type IN ('classroom', 'lab', 'library', 'canteen', 'office', 'auditorium',
                          'hostel', 'server_room', 'outdoor', 'restroom', 'other')
    ) FROM rooms
    UNION ALL
    SELECT 'academic_terms', count(*), count(*) FILTER (start_date < end_date) FROM academic_terms
    UNION ALL
    SELECT 'public_holidays', count(*), count(*) FROM public_holidays
)
SELECT run_no, table_name, offered, offered - valid AS rejected,
       if(run_no = 1, valid, 0) AS inserted, if(run_no = 1, 0, valid) AS skipped, valid AS stored
FROM offers, (VALUES (1), (2)) runs(run_no)
