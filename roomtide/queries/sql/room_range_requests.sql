SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY r.ts, r.sensor_type, avg_value NULLS FIRST, min_value NULLS FIRST,
                    max_value NULLS FIRST
       ) AS seq,
       r.ts, r.sensor_type, avg_value, min_value, max_value
FROM (SELECT DISTINCT * FROM user_requests WHERE request_type = 'get.range') q
JOIN sensor_readings r ON room_id = target_id AND r.ts BETWEEN range_start AND range_end
WHERE r.sensor_type = coalesce(q.sensor_type, r.sensor_type)
