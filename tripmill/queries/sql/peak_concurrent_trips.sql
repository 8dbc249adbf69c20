WITH steps AS (
    SELECT service, unnest([pickup_time, dropoff_time]) AS moment, unnest([1, -1]) AS step
    FROM trips
    WHERE dropoff_time > pickup_time
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY service ORDER BY moment)::BIGINT AS under_way FROM steps
)
SELECT service, moment::DATE AS pickup_date, under_way AS peak_trips, moment AS peak_time
FROM levels
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY service, pickup_date ORDER BY under_way DESC, moment) = 1
