SELECT *,
       hour(utc)::INTEGER AS hour,
       (isodow(utc) - 1)::INTEGER AS day_of_week,
       month(utc)::INTEGER AS month,
       dayofyear(utc)::INTEGER AS day_of_year,
       year(utc)::INTEGER AS year,
       (hour(utc) NOT BETWEEN 6 AND 21)::INTEGER AS is_night,
       (hour(utc) BETWEEN 8 AND 12)::INTEGER AS is_morning_peak,
       (hour(utc) BETWEEN 13 AND 17)::INTEGER AS is_afternoon_peak
FROM {exports}
