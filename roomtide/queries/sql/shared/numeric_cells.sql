-- One row per line and numeric column of its own export.
SELECT dataset, row_id, name, value::DOUBLE AS value
FROM {timed_exports}
UNPIVOT INCLUDE NULLS (value FOR name IN (
    is_weekend, is_holiday, is_exam_period,
    room_count, total_capacity, outdoor_temp_c, total_energy_kwh,
    capacity, avg_value, min_value, max_value, stddev_value, sum_avg, sample_count,
    hour, day_of_week, month, day_of_year, year, is_night, is_morning_peak, is_afternoon_peak
))
WHERE CASE
    WHEN name IN ('room_count', 'total_capacity', 'outdoor_temp_c', 'total_energy_kwh')
        THEN dataset = 'energy'
    WHEN name IN ('capacity', 'sum_avg', 'sample_count') OR name LIKE '%_value'
        THEN dataset <> 'energy'
    ELSE true
END
