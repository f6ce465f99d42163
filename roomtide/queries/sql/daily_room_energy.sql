SELECT room_id, (ts AT TIME ZONE 'UTC')::DATE AS reading_date,
       sum(avg_value) AS energy_total, max(avg_value) AS energy_peak, count(*) AS window_count
FROM (
    FROM sensor_readings
    WHERE sensor_type = 'energy'
    QUALIFY row_number() OVER (
        PARTITION BY ts, room_id, building_id ORDER BY created_at DESC, avg_value DESC
    ) = 1
)
GROUP BY ALL
