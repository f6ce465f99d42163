SELECT * EXCLUDE (capacity), planned_share * capacity AS planned_persons
FROM {holiday_rooms}
