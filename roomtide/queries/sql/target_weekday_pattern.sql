SELECT dataset, day_of_week, dayname(DATE '2024-01-01' + day_of_week) AS day_name,
       avg(target) AS mean_value, count(target) AS value_count
FROM (
    SELECT dataset, range::INTEGER AS day_of_week
    FROM unnest(['energy', 'canteen', 'library']) datasets(dataset), range(7)
)
LEFT JOIN {timed_exports} USING (dataset, day_of_week)
GROUP BY ALL
