WITH days AS (
    SELECT pickup_location_id AS location_id, pickup_time::DATE AS pickup_date, count(*) AS trips
    FROM trips
    WHERE pickup_location_id IS NOT NULL AND pickup_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.* EXCLUDE (shift), coalesce(sum(other.trips), 0) / 8 AS baseline
    FROM (SELECT *, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS shift FROM days) AS today
    LEFT JOIN days AS other
        ON other.location_id = today.location_id AND other.pickup_date = today.pickup_date + shift
    GROUP BY ALL
)
SELECT *, (trips - baseline) / sqrt(baseline + 1) AS score FROM compared
