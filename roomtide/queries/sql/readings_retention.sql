SELECT reading_date, rows_before, if(dropped, 0, rows_before) AS rows_after, dropped
FROM (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS reading_date, count(*) AS rows_before,
           reading_date + 1 <= ({as_of} AT TIME ZONE 'UTC') - INTERVAL 90 DAY AS dropped
    FROM sensor_readings
    GROUP BY reading_date
)
