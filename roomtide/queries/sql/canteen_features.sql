SELECT * EXCLUDE (dataset) FROM {congestion_features} WHERE dataset = 'canteen'
