WITH scored AS (
    SELECT *, (
        SELECT avg(avg_value)
        FROM sensor_readings r
        WHERE r.room_id = p.room_id AND sensor_type = prediction_type
          AND r.ts BETWEEN p.ts AND valid_until
    ) AS actual
    FROM ml_predictions p
)
SELECT prediction_type, model_version, count(*) AS prediction_count, count(actual) AS scored_count,
       avg(actual) AS mean_actual,
       avg(predicted_value) FILTER (actual IS NOT NULL) AS mean_predicted,
       avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2
FROM (SELECT *, predicted_value - actual AS error FROM scored)
GROUP BY ALL
