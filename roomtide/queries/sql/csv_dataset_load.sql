SELECT dataset, row_id, ts, building_id, activity_type, active_events, holiday_name, is_weekend,
       target
FROM {exports}
