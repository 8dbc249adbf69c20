WITH totals AS (
    SELECT
        stage, pickup_time::DATE AS pickup_date, dropoff_location_id, count(*) AS trips,
        coalesce(sum(round(total_amount * 100)), 0)::BIGINT AS total_cents
    FROM (
        SELECT 'first' AS stage, * EXCLUDE (service) FROM yellow_rows WHERE service = 'yellow'
        UNION ALL
        SELECT 'final', * FROM replaced_trips
    )
    GROUP BY ALL
)
SELECT
    later.* EXCLUDE (stage),
    CASE
        WHEN earlier.stage IS NULL THEN 'inserted'
        WHEN (earlier.trips, earlier.total_cents) = (later.trips, later.total_cents)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM (SELECT * FROM totals WHERE stage = 'final') AS later
LEFT JOIN (SELECT * FROM totals WHERE stage = 'first') AS earlier
    ON earlier.pickup_date IS NOT DISTINCT FROM later.pickup_date
    AND earlier.dropoff_location_id IS NOT DISTINCT FROM later.dropoff_location_id
