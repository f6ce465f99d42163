SELECT CASE
    WHEN sensor_type = 'temperature' AND avg_value > 30 THEN 'TEMP_HIGH'
    WHEN sensor_type = 'temperature' AND avg_value < 16 THEN 'TEMP_LOW'
    WHEN sensor_type = 'humidity' AND avg_value > 90 THEN 'HUMIDITY_HIGH'
    WHEN sensor_type = 'humidity' AND avg_value < 15 THEN 'HUMIDITY_LOW'
    WHEN sensor_type = 'pressure' AND avg_value > 1040 THEN 'PRESSURE_HIGH'
    WHEN sensor_type = 'pressure' AND avg_value < 985 THEN 'PRESSURE_LOW'
    WHEN sensor_type = 'vibration' AND avg_value > 15 THEN 'VIBRATION_SPIKE'
    WHEN sensor_type = 'occupancy' AND avg_value > 120 THEN 'OVERCAPACITY'
END
