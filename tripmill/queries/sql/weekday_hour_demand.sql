SELECT
    (slot // 24)::INT AS pickup_day,
    (slot % 24)::INT AS hour_of_day,
    count(*) FILTER (service = 'fhv') AS fhv_trips,
    count(*) FILTER (service = 'green') AS green_trips,
    count(*) FILTER (service = 'yellow') AS yellow_trips,
    count(service) / nullif(sum(count(service)) OVER (), 0) AS share
FROM range(168) AS slots(slot)
LEFT JOIN trips ON slot = (isodow(pickup_time) - 1) * 24 + hour(pickup_time)
GROUP BY slot
