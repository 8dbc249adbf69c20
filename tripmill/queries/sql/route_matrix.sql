SELECT
    pickup_location_id, dropoff_location_id,
    count(*) AS trips,
    count(*) FILTER (seconds > 0) AS timed_trips,
    quantile_cont(seconds, 0.5) FILTER (seconds > 0) AS median_seconds,
    quantile_cont(seconds, 0.9) FILTER (seconds > 0) AS p90_seconds,
    sum(total_amount) AS total_amount
FROM (SELECT *, date_diff('second', pickup_time, dropoff_time) AS seconds FROM trips)
GROUP BY pickup_location_id, dropoff_location_id
