WITH gaps AS (
    SELECT
        base, pickup_time,
        pickup_time - lag(pickup_time) OVER (PARTITION BY base ORDER BY pickup_time) AS gap
    FROM tidied_trips
    WHERE base IS NOT NULL AND pickup_time IS NOT NULL
), numbered AS (
    SELECT
        *,
        sum(if(gap > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY base ORDER BY pickup_time)
            AS session
    FROM gaps
)
SELECT base, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(*) AS trips
FROM numbered
GROUP BY base, session
