SELECT dataset, date_trunc('month', utc)::DATE AS month_start,
       avg(target) AS mean_value, count(target) AS value_count
FROM {exports}
WHERE ts IS NOT NULL
GROUP BY ALL
