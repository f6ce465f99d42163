WITH correlations AS (
    SELECT dataset, name AS column_name,
           CASE WHEN NOT isnan(corr(value, target)) THEN corr(value, target) END AS correlation
    FROM {numeric_cells} JOIN {exports} USING (dataset, row_id)
    GROUP BY ALL
)
SELECT dataset,
       row_number() OVER (
           PARTITION BY dataset
           ORDER BY column_name NOT IN ('total_energy_kwh', 'avg_value'),
                    round(abs(correlation), 12) DESC NULLS LAST, column_name
       )::INTEGER AS seq,
       column_name, correlation
FROM correlations
QUALIFY seq <= 15
