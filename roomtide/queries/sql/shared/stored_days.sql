SELECT (ts AT TIME ZONE 'UTC')::DATE AS reading_date,
       reading_date + 1 <= ({as_of} AT TIME ZONE 'UTC') - INTERVAL 7 DAY AS compacted,
       count(*) AS row_count, count(DISTINCT (room_id, building_id, sensor_type)) AS segment_count,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(avg_value) AS value_sum
FROM sensor_readings
GROUP BY reading_date
