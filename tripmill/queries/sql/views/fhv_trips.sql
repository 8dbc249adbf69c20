SELECT
    dispatching_base_num, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    sr_flag, affiliated_base_num, season, hour_of_day, dropoff_hour, pickup_day, pickup_timeofday,
    dropoff_timeofday, day_of_week, file_year, file_month
FROM loaded_rows
WHERE service = 'fhv'
