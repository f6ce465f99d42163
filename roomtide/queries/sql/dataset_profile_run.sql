SELECT dataset, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(target) AS target_mean, stddev_samp(target) AS target_stddev
FROM {exports}
GROUP BY dataset
