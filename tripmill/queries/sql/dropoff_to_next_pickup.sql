SELECT
    arrival.service, arrival.dropoff_location_id AS location_id, arrival.dropoff_timeofday,
    count(*) AS dropoffs,
    count(departure.pickup_time) AS matched,
    median(date_diff('second', arrival.dropoff_time, departure.pickup_time)) AS median_wait_seconds
FROM trips AS arrival
ASOF LEFT JOIN trips AS departure
    ON departure.service = arrival.service
    AND departure.pickup_location_id = arrival.dropoff_location_id
    AND arrival.dropoff_time < departure.pickup_time
WHERE arrival.dropoff_time IS NOT NULL AND arrival.dropoff_location_id IS NOT NULL
GROUP BY ALL
