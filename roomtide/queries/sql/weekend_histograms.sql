WITH targets AS (
    SELECT dataset, is_weekend, target FROM {exports}
    WHERE target IS NOT NULL AND is_weekend IN (0, 1)
), bins AS (
    SELECT dataset, is_weekend, unnest(range(50))::INTEGER AS bin,
           min(target) - if(min(target) = max(target), 0.5, 0) AS lo,
           max(target) + if(min(target) = max(target), 0.5, 0) AS hi
    FROM targets
    GROUP BY dataset, is_weekend
)
SELECT dataset, is_weekend, bin,
       lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(*) FILTER (least(floor((target - lo) * 50 / (hi - lo)), 49) = bin) AS value_count,
       avg(target) AS group_mean
FROM bins JOIN targets USING (dataset, is_weekend)
GROUP BY ALL
