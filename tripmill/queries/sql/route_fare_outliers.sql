SELECT service, pickup_location_id, dropoff_location_id, pickup_time, distance, fare, q1, q3
FROM metered_trips
JOIN (
    SELECT
        service, pickup_location_id, dropoff_location_id,
        quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3
    FROM metered_trips
    GROUP BY ALL
) USING (service, pickup_location_id, dropoff_location_id)
WHERE fare < q1 - 1.5 * (q3 - q1) OR fare > q3 + 1.5 * (q3 - q1)
