-- The three datasets in one relation, with missing values as nulls and the UTC time as "utc".
WITH raw AS (
    SELECT 'energy' AS dataset, *, total_energy_kwh AS target FROM energy_raw
    UNION ALL BY NAME
    SELECT *, avg_value AS target FROM congestion_raw WHERE dataset IN ('canteen', 'library')
)
SELECT dataset, row_id, ts, make_timestamp(epoch_us(ts)) AS utc,
       is_weekend, is_holiday, is_exam_period, room_count, total_capacity, capacity, sample_count,
       list_filter(
           [COLUMNS('building_id|room_id|_type|active_events|holiday_name')],
           lambda cell: cell NOT IN ('', 'NA', 'N/A', 'NaN', 'None', 'null')
       )[1],
       list_filter(
           [COLUMNS('_value|sum_avg|outdoor_temp_c|total_energy_kwh|target')],
           lambda cell: NOT isnan(cell)
       )[1]
FROM raw
