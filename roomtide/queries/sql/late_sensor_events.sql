SELECT message_id, sensor_id, building_id, floor, room_id, sensor_type, raw_value, unit, ts,
       quality, received_at, if(ts < received_at, 'late', 'ahead') AS reason
FROM {sensor_events}
WHERE abs(epoch_us(ts) - epoch_us(received_at)) > 600000000
