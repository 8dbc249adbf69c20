SELECT service, side, location_id, count(*) AS trips, sum(total_amount) AS total_amount
FROM (
    SELECT *, 'pickup' AS side, pickup_location_id AS location_id FROM trips
    UNION ALL
    SELECT *, 'dropoff', dropoff_location_id FROM trips
)
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup WHERE locationid = location_id)
GROUP BY service, side, location_id
