WITH gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts, 1, ts) OVER kind) > 60000000 AS after_gap
    FROM sensor_readings
    WHERE anomaly_flag
    WINDOW kind AS (PARTITION BY room_id, sensor_type, anomaly_type ORDER BY ts)
), numbered AS (
    SELECT *, count_if(after_gap) OVER kind AS episode
    FROM gaps
    WINDOW kind AS (PARTITION BY room_id, sensor_type, anomaly_type ORDER BY ts)
)
SELECT room_id, sensor_type, anomaly_type, min(ts) AS started_at, max(ts) AS ended_at,
       count(DISTINCT ts) AS window_count,
       min(avg_value) AS lowest_value, max(avg_value) AS highest_value
FROM numbered
GROUP BY room_id, sensor_type, anomaly_type, episode
