SELECT * EXCLUDE (service) FROM yellow_rows WHERE service = 'yellow'
