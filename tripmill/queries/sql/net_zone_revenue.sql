SELECT
    zone_name,
    coalesce(sum(paid), 0)::BIGINT AS gross_cents,
    sum(cancelled)::BIGINT AS cancelled_cents,
    gross_cents - cancelled_cents AS net_cents
FROM (
    SELECT dropoff_location_id, round(total_amount * 100) AS paid, 0 AS cancelled FROM metered_trips
    UNION ALL
    SELECT dropoff_location_id, 0, cancelled_cents FROM refund_matches WHERE loaded_trips > 0
)
JOIN zone_lookup ON locationid = dropoff_location_id
GROUP BY zone_name
