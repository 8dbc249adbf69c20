SELECT
    service, payment_type, pickup_timeofday,
    count(*) AS trips,
    count(*) FILTER (tip > 0) AS tipped_trips,
    sum(tip) / sum(fare) FILTER (tip IS NOT NULL) AS tip_rate
FROM metered_trips
GROUP BY ALL
