-- Refunds per key, with the loaded trips that they match.
WITH paid_back AS (
    SELECT
        source AS service, pickup_time, dropoff_time,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
        round(-total_amount * 100)::BIGINT AS amount_cents,
        count(*) AS refunds
    FROM screened_rows
    WHERE source IN ('green', 'yellow') AND fare_amount < 0 AND total_amount < 0
        AND coalesce(bad_column, '') NOT LIKE '%time'
    GROUP BY ALL
), matched AS (
    SELECT refund.*, count(trip.service) AS loaded_trips
    FROM paid_back AS refund
    LEFT JOIN metered_trips AS trip
        ON trip.service = refund.service
        AND round(trip.total_amount * 100) = refund.amount_cents
        AND trip.pickup_time IS NOT DISTINCT FROM refund.pickup_time
        AND trip.dropoff_time IS NOT DISTINCT FROM refund.dropoff_time
        AND trip.pickup_location_id IS NOT DISTINCT FROM refund.pickup_location_id
        AND trip.dropoff_location_id IS NOT DISTINCT FROM refund.dropoff_location_id
    GROUP BY ALL
)
SELECT *, amount_cents * least(refunds, loaded_trips) AS cancelled_cents FROM matched
