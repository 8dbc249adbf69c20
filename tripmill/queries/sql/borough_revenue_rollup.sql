SELECT
    CASE grouping(borough, zone_name) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END
        AS level,
    borough, zone_name,
    count(*) AS trips,
    coalesce(sum(total_amount) FILTER (service = 'green'), 0) AS green_amount,
    coalesce(sum(total_amount) FILTER (service = 'yellow'), 0) AS yellow_amount,
    coalesce(sum(total_amount), 0) AS total_amount
FROM metered_trips JOIN zone_lookup ON locationid = dropoff_location_id
GROUP BY ROLLUP (borough, zone_name)
