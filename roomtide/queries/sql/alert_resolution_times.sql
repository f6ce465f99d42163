SELECT building_id, severity,
       count(*) AS alert_count, count(*) FILTER (NOT resolved) AS open_count,
       count(minutes) AS timed_count,
       avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM (
    SELECT *, CASE WHEN resolved AND resolved_at >= triggered_at
                   THEN (epoch_us(resolved_at) - epoch_us(triggered_at)) / 60000000 END AS minutes
    FROM alerts
)
LEFT JOIN rooms USING (room_id)
GROUP BY ALL
