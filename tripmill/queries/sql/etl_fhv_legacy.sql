SELECT * REPLACE (
    coalesce(dispatching_base_num, 'None') AS dispatching_base_num,
    coalesce(sr_flag::DOUBLE::VARCHAR, 'nan') AS sr_flag,
    coalesce(affiliated_base_num, 'None') AS affiliated_base_num,
    dropoff_hour AS dropoff_timeofday
)
FROM fhv_trips
