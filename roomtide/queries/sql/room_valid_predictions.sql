SELECT room_id,
       row_number() OVER (PARTITION BY room_id ORDER BY ts DESC, prediction_id) AS seq,
       count(*) OVER (PARTITION BY room_id) AS room_total,
       * EXCLUDE (room_id)
FROM {valid_predictions}
