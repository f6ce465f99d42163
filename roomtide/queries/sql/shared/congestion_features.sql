SELECT dataset, row_id, building_id, room_id, room_type, sensor_type, activity_type,
       is_weekend, is_holiday, is_exam_period, capacity, avg_value,
       hour, day_of_week, month, day_of_year, year, is_night, is_morning_peak, is_afternoon_peak,
       has_active_event, half_hour
FROM {features}
