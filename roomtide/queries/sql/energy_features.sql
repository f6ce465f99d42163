SELECT row_id, building_id, building_type, activity_type, is_weekend, is_holiday, is_exam_period,
       room_count, total_capacity, outdoor_temp_c, total_energy_kwh,
       hour, day_of_week, month, day_of_year, year, is_night, is_morning_peak, is_afternoon_peak,
       has_active_event
FROM {features}
WHERE dataset = 'energy'
