SELECT
    nullif(dispatching_base_num, '') AS dispatching_base_num,
    pickup_time::VARCHAR AS pickup_time,
    dropoff_time::VARCHAR AS dropoff_time,
    pickup_location_id, dropoff_location_id, sr_flag,
    nullif(affiliated_base_num, '') AS affiliated_base_num,
    season, file_year, file_month
FROM fhv_trips
