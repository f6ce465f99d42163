WITH newest AS (
    FROM {windows}
    QUALIFY row_number() OVER (
        PARTITION BY room_id, sensor_type ORDER BY ts DESC, building_id DESC NULLS LAST
    ) = 1
), fields AS (
    SELECT room_id,
           sensor_type || unnest(['_avg', '_min', '_max', '_count', '_anomaly_flag', '_anomaly_type'])
               AS field_name,
           unnest([
               printf('%.2f', avg_value), printf('%.2f', min_value), printf('%.2f', max_value),
               sample_count::VARCHAR, if(anomaly_type IS NULL, 'False', 'True'), anomaly_type
           ]) AS field_value
    FROM newest
    UNION ALL
    SELECT room_id, 'last_updated', strftime(max(ts) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    FROM newest
    GROUP BY room_id
)
SELECT 'room:' || room_id AS record_key, field_name, field_value FROM fields WHERE field_value IS NOT NULL
