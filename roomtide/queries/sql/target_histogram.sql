WITH targets AS (
    SELECT dataset, target FROM {exports} WHERE target IS NOT NULL
), bins AS (
    SELECT dataset, unnest(range(60))::INTEGER AS bin,
           min(target) - if(min(target) = max(target), 0.5, 0) AS lo,
           max(target) + if(min(target) = max(target), 0.5, 0) AS hi
    FROM targets
    GROUP BY dataset
)
SELECT dataset, bin,
       lo + bin * (hi - lo) / 60 AS bin_low, lo + (bin + 1) * (hi - lo) / 60 AS bin_high,
       count(*) FILTER (least(floor((target - lo) * 60 / (hi - lo)), 59) = bin) AS value_count
FROM bins JOIN targets USING (dataset)
GROUP BY ALL
