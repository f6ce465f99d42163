SELECT message_id,
       body ->> 'readingId' AS reading_id,
       body ->> 'nodeId' AS sensor_id,
       body ->> 'buildingId' AS building_id,
       body ->> 'roomId' AS room_id,
       body ->> 'type' AS sensor_type,
       try_cast(body ->> 'value' AS DOUBLE) AS raw_value,
       body ->> 'unit' AS unit,
       make_timestamptz(try_cast(body ->> 'ts' AS BIGINT) * 1000) AS ts
FROM {parsed_messages}
WHERE topic IN ('sensor.raw', 'sensor.processed')
  AND (body ->> 'schema') = 'SensorReading/v1'
  AND (body ->> 'error') IS NULL
  AND room_id IS NOT NULL
  AND sensor_type IS NOT NULL
  AND json_type(body, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(body, 'ts') IN ('BIGINT', 'UBIGINT')
