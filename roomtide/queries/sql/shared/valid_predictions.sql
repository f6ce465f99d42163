SELECT room_id, prediction_type, prediction_id, ts, predicted_value, confidence, model_version,
       valid_until
FROM ml_predictions
WHERE valid_until >= {as_of}
