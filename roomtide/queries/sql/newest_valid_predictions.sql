SELECT type_filter,
       row_number() OVER (PARTITION BY type_filter ORDER BY ts DESC, prediction_id)::INTEGER AS seq,
       p.*
FROM {valid_predictions} p, unnest(['all', 'energy', 'occupancy']) filters(type_filter)
WHERE type_filter IN ('all', prediction_type)
QUALIFY seq <= 50
