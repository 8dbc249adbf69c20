SELECT
    coalesce(service, 'ALL') AS service,
    coalesce(season, 'ALL') AS season,
    coalesce(day_of_week, 'ALL') AS day_of_week,
    coalesce(pickup_timeofday, 'ALL') AS pickup_timeofday,
    count(*) AS trips,
    count(pickup_time) AS pickups,
    sum(total_amount) AS total_amount
FROM trips
GROUP BY CUBE (service, season, day_of_week, pickup_timeofday)
HAVING count(*) > 0
