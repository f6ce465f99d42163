SELECT m.topic, m.topic_partition, time_bucket(INTERVAL 1 MINUTE, m.received_at) AS minute_start,
       count(*) AS received,
       count(e.message_id) AS accepted,
       count(*) - count(e.message_id) AS dropped,
       max(epoch_us(m.received_at) // 1000 - e.timestamp_ms) AS max_delay_ms
FROM broker_messages m
LEFT JOIN {sensor_events} e ON e.message_id = m.message_id
WHERE m.topic IN ('sensor.raw', 'sensor.processed')
GROUP BY ALL
