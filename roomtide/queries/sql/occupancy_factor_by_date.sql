SELECT * FROM {day_factors}
