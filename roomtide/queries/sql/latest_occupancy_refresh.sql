SELECT DISTINCT ON (room_id)
       room_id, building_id, ts, avg_value AS occupancy_count, anomaly_flag, anomaly_type
FROM sensor_readings
WHERE sensor_type = 'occupancy'
ORDER BY ts DESC, created_at DESC, building_id DESC, avg_value DESC, anomaly_flag DESC,
         anomaly_type DESC
