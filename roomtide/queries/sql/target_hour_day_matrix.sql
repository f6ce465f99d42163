SELECT dataset, hour,
       avg(target) FILTER (day_of_week = 0) AS monday,
       avg(target) FILTER (day_of_week = 1) AS tuesday,
       avg(target) FILTER (day_of_week = 2) AS wednesday,
       avg(target) FILTER (day_of_week = 3) AS thursday,
       avg(target) FILTER (day_of_week = 4) AS friday,
       avg(target) FILTER (day_of_week = 5) AS saturday,
       avg(target) FILTER (day_of_week = 6) AS sunday
FROM {timed_exports}
WHERE ts IS NOT NULL AND target IS NOT NULL
GROUP BY ALL
