SELECT
    question,
    row_number() OVER (
        PARTITION BY question ORDER BY round(total, 2) DESC NULLS LAST, label NULLS LAST
    )::INT AS place,
    label,
    total
FROM (
    SELECT 'busiest_season' AS question, season AS label, count(pickup_time)::DOUBLE AS total
    FROM trips GROUP BY season
    UNION ALL
    SELECT 'busiest_period', pickup_timeofday, count(*) FROM trips GROUP BY pickup_timeofday
    UNION ALL
    SELECT 'busiest_weekday', day_of_week, count(*) FROM trips GROUP BY day_of_week
    UNION ALL
    SELECT 'top_revenue_zone', zone_name, sum(total_amount)
    FROM metered_trips JOIN zone_lookup ON locationid = dropoff_location_id
    GROUP BY zone_name
)
