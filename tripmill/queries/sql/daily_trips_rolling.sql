WITH days AS (
    SELECT service, pickup_time::DATE AS pickup_date, count(*) AS trips
    FROM trips
    WHERE pickup_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(if(today.pickup_date - past.pickup_date < 7, past.trips, 0)) / 7 AS mean_7d,
    sum(if(today.pickup_date - past.pickup_date = 7, past.trips, 0))::BIGINT AS week_before,
    sum(past.trips)::BIGINT AS running_trips
FROM days AS today
JOIN days AS past ON past.service = today.service AND past.pickup_date <= today.pickup_date
GROUP BY ALL
