SELECT * FROM fhv_trips
