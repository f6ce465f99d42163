WITH cells AS (
    FROM {numeric_cells}
    WHERE name NOT IN (
        'day_of_week', 'day_of_year', 'is_night', 'is_morning_peak', 'is_afternoon_peak'
    )
)
SELECT dataset, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
       CASE WHEN NOT isnan(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (dataset, row_id)
WHERE a.name < b.name
GROUP BY ALL
