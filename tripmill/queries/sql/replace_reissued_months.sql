SELECT * FROM replaced_trips
