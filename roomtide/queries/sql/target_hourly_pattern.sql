SELECT dataset, hour, avg(target) AS mean_value, count(target) AS value_count
FROM {timed_exports}
WHERE ts IS NOT NULL
GROUP BY ALL
