SELECT
    season, pickup_timeofday,
    row_number() OVER (
        PARTITION BY season, pickup_timeofday ORDER BY count(*) DESC, zone_name NULLS LAST
    )::INT AS place,
    zone_name,
    count(*) AS trips
FROM trips JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY season, pickup_timeofday, zone_name
QUALIFY place <= 5
