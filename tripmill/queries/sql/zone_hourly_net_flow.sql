WITH grid AS (
    SELECT locationid AS location_id, unnest(range(24))::INT AS hour FROM zone_lookup
), counted AS (
    SELECT
        location_id,
        hour AS hour_of_day,
        (
            SELECT count(*) FROM trips
            WHERE pickup_location_id = location_id AND hour(pickup_time) = hour
        ) AS pickups,
        (
            SELECT count(*) FROM trips
            WHERE dropoff_location_id = location_id AND hour(dropoff_time) = hour
        ) AS dropoffs
    FROM grid
)
SELECT
    *,
    dropoffs - pickups AS net_flow,
    sum(net_flow) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_flow
FROM counted
