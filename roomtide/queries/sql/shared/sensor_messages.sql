SELECT message_id, topic, topic_partition, received_at, payload,
       body IS NOT NULL AS is_object,
       body ->> 'sensor_id' AS sensor_id,
       body ->> 'building_id' AS building_id,
       body ->> 'room_id' AS room_id,
       body ->> 'sensor_type' AS sensor_type,
       body ->> 'unit' AS unit,
       CASE WHEN json_type(body, 'floor') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'floor' AS INTEGER) END AS floor,
       CASE WHEN json_type(body, 'timestamp_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'timestamp_ms' AS BIGINT) END AS timestamp_ms,
       CASE WHEN json_type(body, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'value' AS DOUBLE) END AS raw_value,
       CASE WHEN json_type(body, 'quality') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'quality' AS DOUBLE) END AS quality
FROM {parsed_messages}
WHERE topic IN ('sensor.raw', 'sensor.processed')
