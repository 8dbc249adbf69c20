-- The accepted rows of every source under their warehouse names, with calendar labels.
SELECT
    source AS service,
    vendorid::BIGINT AS vendor_id, pickup_time, dropoff_time, store_and_fwd_flag,
    filled_code::BIGINT AS rate_code_id,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    passenger_count::BIGINT AS passengers, trip_distance AS distance, fare_amount AS fare,
    extra, mta_tax, tip_amount AS tip, tolls_amount, improvement_surcharge, total_amount,
    payment_type::BIGINT AS payment_type, congestion_surcharge,
    CASE
        WHEN pickup_time IS NULL OR dropoff_time IS NULL THEN '0'
        WHEN earlier >= DATE '2018-12-01' AND later < DATE '2019-03-01' THEN 'winter'
        WHEN earlier >= DATE '2019-03-01' AND later < DATE '2019-06-01' THEN 'spring'
        WHEN earlier >= DATE '2019-06-01' AND later < DATE '2019-09-01' THEN 'summer'
        WHEN earlier >= DATE '2019-09-01' AND later < DATE '2019-12-01' THEN 'autumn'
        WHEN earlier >= DATE '2019-12-01' AND later < DATE '2020-01-01' THEN 'winter'
        ELSE '0'
    END AS season,
    hour(pickup_time)::VARCHAR AS hour_of_day,
    hour(dropoff_time)::VARCHAR AS dropoff_hour,
    (isodow(pickup_time) - 1)::VARCHAR AS pickup_day,
    CASE
        WHEN hour(pickup_time) BETWEEN 6 AND 11 THEN 'Morning'
        WHEN hour(pickup_time) BETWEEN 12 AND 15 THEN 'Afternoon'
        WHEN hour(pickup_time) BETWEEN 16 AND 21 THEN 'Evening'
        ELSE 'Late night'
    END AS pickup_timeofday,
    CASE
        WHEN hour(dropoff_time) BETWEEN 6 AND 11 THEN 'Morning'
        WHEN hour(dropoff_time) BETWEEN 12 AND 15 THEN 'Afternoon'
        WHEN hour(dropoff_time) BETWEEN 16 AND 21 THEN 'Evening'
        ELSE 'Late night'
    END AS dropoff_timeofday,
    coalesce(dayname(pickup_time), 'Invalid Day') AS day_of_week,
    file_year, file_month, dispatching_base_num,
    regexp_replace(sr_flag::VARCHAR, '\.0$', '') AS sr_flag,
    affiliated_base_number AS affiliated_base_num
FROM (
    SELECT *, least(pickup_time, dropoff_time) AS earlier,
           greatest(pickup_time, dropoff_time) AS later
    FROM screened_rows
    WHERE billable AND bad_column IS NULL
)
