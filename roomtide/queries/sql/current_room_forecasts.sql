SELECT *
FROM {valid_predictions}
WHERE prediction_type IN ('energy', 'occupancy')
QUALIFY row_number() OVER (
    PARTITION BY room_id, prediction_type ORDER BY ts DESC, prediction_id
) = 1
