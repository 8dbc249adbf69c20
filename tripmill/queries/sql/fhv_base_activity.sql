SELECT
    base,
    count(*) AS trips,
    count(*) FILTER (sr_flag = '1') AS shared_trips,
    count(DISTINCT pickup_time::DATE) AS active_days,
    count(DISTINCT pickup_location_id) AS pickup_zones,
    count(*) FILTER (base <> car_base) AS borrowed_trips
FROM tidied_trips
GROUP BY base
