SELECT zone_name, count(*) AS trips, sum(total_amount) AS total_amount
FROM metered_trips JOIN zone_lookup ON locationid = dropoff_location_id
GROUP BY zone_name
