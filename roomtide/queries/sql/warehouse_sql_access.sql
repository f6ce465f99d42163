WITH still_open AS (FROM {active_alerts}),
     hours AS (FROM {hourly_readings}),
     occupancy AS (FROM {latest_occupancy_refresh}),
     recent AS (FROM {hourly_anomalies_refresh})
SELECT room_id, building_name, status, last_reading_ts,
       (SELECT count(*) FROM still_open WHERE room_id = r.room_id) AS open_alerts,
       (SELECT max(duration_minutes) FROM still_open WHERE room_id = r.room_id) AS longest_open_minutes,
       (SELECT coalesce(sum(sample_count), 0)::BIGINT FROM hours WHERE room_id = r.room_id) AS reading_count,
       (SELECT coalesce(sum(anomalies_detected), 0)::BIGINT FROM hours WHERE room_id = r.room_id)
           AS anomalous_sensor_hours,
       (SELECT occupancy_count FROM occupancy WHERE room_id = r.room_id) AS occupancy_count,
       (SELECT coalesce(sum(anomaly_count), 0)::BIGINT FROM recent WHERE room_id = r.room_id)
           AS recent_anomaly_count
FROM {current_room_status} r
