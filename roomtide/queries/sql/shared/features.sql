SELECT dataset, row_id,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY coalesce(building_id, 'unknown')) - 1)
           ::INTEGER AS building_id,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY coalesce(building_type, 'unknown')) - 1)
           ::INTEGER AS building_type,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY coalesce(room_id, 'unknown')) - 1)
           ::INTEGER AS room_id,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY coalesce(room_type, 'unknown')) - 1)
           ::INTEGER AS room_type,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY coalesce(sensor_type, 'unknown')) - 1)
           ::INTEGER AS sensor_type,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY coalesce(activity_type, 'unknown')) - 1)
           ::INTEGER AS activity_type,
       coalesce(COLUMNS('^is_|capacity|room_count|temp_c|kwh|avg_value|hour|day_of|month|year'), 0),
       (active_events IS NOT NULL)::INTEGER AS has_active_event,
       coalesce(minute(utc) >= 30, false)::INTEGER AS half_hour
FROM {timed_exports}
