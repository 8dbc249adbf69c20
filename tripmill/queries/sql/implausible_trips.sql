SELECT
    service, file_year, file_month,
    count(*) AS trips,
    count(*) FILTER (dropoff_time < pickup_time) AS backwards,
    count(*) FILTER (dropoff_time = pickup_time) AS instant,
    count(*) FILTER (dropoff_time > pickup_time + INTERVAL 1 DAY) AS too_long,
    count(*) FILTER (
        dropoff_time > pickup_time AND distance * 3600 / epoch(dropoff_time - pickup_time) > 100
    ) AS too_fast
FROM trips
GROUP BY ALL
