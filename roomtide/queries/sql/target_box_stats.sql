WITH quartiles AS (
    SELECT dataset, quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.5) AS q2,
           quantile_cont(target, 0.75) AS q3
    FROM {exports}
    WHERE target IS NOT NULL
    GROUP BY dataset
)
SELECT dataset, q1, q2, q3,
       least(q1, min(target) FILTER (target >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(target) FILTER (target <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (target < q1 - 1.5 * (q3 - q1)) AS outliers_low,
       count(*) FILTER (target > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM quartiles JOIN {exports} USING (dataset)
GROUP BY dataset, q1, q2, q3
