SELECT
    service, file_year, file_month, pickup_time, dropoff_time,
    pickup_location_id, dropoff_location_id, rate_code_id, total_amount,
    if(service = 'fhv', coalesce(dispatching_base_num, 'None'), NULL) AS dispatching_base_num,
    if(service = 'fhv', coalesce(sr_flag::DOUBLE::VARCHAR, 'nan'), NULL) AS sr_flag,
    if(
        pickup_start = dropoff_start AND pickup_start BETWEEN '1999-12-01' AND '2099-09-01',
        ['spring', 'summer', 'autumn', 'winter'][month(pickup_start) // 3],
        '0'
    ) AS season,
    if(service = 'fhv', dropoff_hour, dropoff_timeofday) AS dropoff_timeofday
FROM (
    SELECT
        *,
        date_trunc('quarter', pickup_time + INTERVAL 1 MONTH) - INTERVAL 1 MONTH AS pickup_start,
        date_trunc('quarter', dropoff_time + INTERVAL 1 MONTH) - INTERVAL 1 MONTH AS dropoff_start
    FROM trips
)
