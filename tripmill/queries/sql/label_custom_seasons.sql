WITH started AS (
    SELECT
        service,
        date_trunc('quarter', pickup_time + INTERVAL 1 MONTH) - INTERVAL 1 MONTH AS pickup_start,
        date_trunc('quarter', dropoff_time + INTERVAL 1 MONTH) - INTERVAL 1 MONTH AS dropoff_start,
        CASE
            WHEN pickup_start = dropoff_start AND pickup_start BETWEEN '1999-12-01' AND '2099-09-01'
                THEN pickup_start::DATE
        END AS range_start
    FROM trips
)
SELECT
    service,
    coalesce(['spring', 'summer', 'autumn', 'winter'][month(range_start) // 3], '0') AS season,
    range_start,
    count(*) AS trips
FROM started
GROUP BY ALL
