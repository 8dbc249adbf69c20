SELECT
    pickup_location_id, dropoff_location_id,
    count(*) AS trips,
    (sum(partners) // 2)::BIGINT AS pairs,
    count(*) FILTER (partners > 0) AS poolable_trips
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_time
            RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
        ) - 1 AS partners
    FROM trips
    WHERE COLUMNS(['pickup_time', 'pickup_location_id', 'dropoff_location_id']) IS NOT NULL
)
GROUP BY ALL
