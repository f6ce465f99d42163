SELECT dataset, column_name, coalesce(cell, 'unknown') AS category,
       (row_number() OVER (PARTITION BY dataset, column_name ORDER BY category) - 1)::INTEGER
           AS code,
       count(*) AS row_count
FROM {exports}
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    building_id, building_type, room_id, room_type, sensor_type, activity_type
))
WHERE column_name IN ('building_id', 'activity_type')
   OR (dataset = 'energy') = (column_name = 'building_type')
GROUP BY dataset, column_name, category
