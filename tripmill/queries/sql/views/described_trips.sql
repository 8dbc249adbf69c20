-- The trips with the values of their zone, date and base, as the star schema gives them.
SELECT
    service, file_year, file_month, pickup_time, dropoff_time,
    pickup_time::DATE AS pickup_date, day_of_week,
    pickup_location_id, origin.zone_name AS pickup_zone, origin.borough AS pickup_borough,
    dropoff_location_id, goal.zone_name AS dropoff_zone, goal.borough AS dropoff_borough,
    nullif(translate(trim(dispatching_base_num, ' '), letters, upper(letters)), '') AS base,
    total_amount
FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters FROM trips)
LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup AS goal ON goal.locationid = dropoff_location_id
