SELECT dataset, count(*) AS total_rows,
       count(*) - count(target) AS missing_count, count(target) AS value_count,
       round(avg(target), 4) AS mean_value,
       round(stddev_samp(target), 4) AS stddev_value,
       round(min(target), 4) AS min_value,
       round(quantile_cont(target, 0.25), 4) AS p25,
       round(quantile_cont(target, 0.5), 4) AS p50,
       round(quantile_cont(target, 0.75), 4) AS p75,
       round(max(target), 4) AS max_value
FROM {exports}
GROUP BY dataset
