SELECT
    service, vendor_id,
    (round(total_amount * 100) - list_sum([
        round(charge * 100)
        FOR charge IN [
            fare, extra, mta_tax, tip, tolls_amount, improvement_surcharge, congestion_surcharge
        ]
    ]))::BIGINT AS gap_cents,
    count(*) AS trips
FROM metered_trips
GROUP BY service, vendor_id, gap_cents
