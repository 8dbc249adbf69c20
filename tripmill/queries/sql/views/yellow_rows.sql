-- The first and the later delivery of yellow trips, in the columns of their table.
SELECT
    service, vendor_id, pickup_time, dropoff_time, passengers, distance, rate_code_id,
    store_and_fwd_flag AS sf_flag, pickup_location_id, dropoff_location_id, payment_type, fare,
    extra, mta_tax, tip, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    season, hour_of_day, dropoff_hour, pickup_day, pickup_timeofday, dropoff_timeofday,
    day_of_week, file_year, file_month
FROM loaded_rows
WHERE service IN ('yellow', 'reissues')
