-- Full rankings for the four standing questions. Place 1 is each question's answer.
-- Parameter :database names the database that holds the loaded tables.
WITH pickups AS (
    SELECT season, pickup_timeofday, day_of_week, pickup_time
    FROM IDENTIFIER(:database || '.fhv_tripdata')
    UNION ALL
    SELECT season, pickup_timeofday, day_of_week, pickup_time
    FROM IDENTIFIER(:database || '.green_tripdata')
    UNION ALL
    SELECT season, pickup_timeofday, day_of_week, pickup_time
    FROM IDENTIFIER(:database || '.yellow_tripdata')
),

-- One scan serves three questions: there are only a few hundred combinations of their labels.
combinations AS (
    SELECT season, pickup_timeofday, day_of_week, count(*) AS trips, count(pickup_time) AS timed
    FROM pickups
    GROUP BY season, pickup_timeofday, day_of_week
),

payments AS (
    SELECT dropoff_location_id, total_amount FROM IDENTIFIER(:database || '.green_tripdata')
    UNION ALL
    SELECT dropoff_location_id, total_amount FROM IDENTIFIER(:database || '.yellow_tripdata')
),

locations AS (
    SELECT dropoff_location_id, sum(CAST(total_amount AS DECIMAL(38, 8))) AS amount
    FROM payments
    GROUP BY dropoff_location_id
),

parts AS (
    SELECT stack(
        3,
        'busiest_season', season, timed,
        'busiest_period', pickup_timeofday, trips,
        'busiest_weekday', day_of_week, trips
    ) AS (question, label, part)
    FROM combinations
    UNION ALL
    SELECT 'top_revenue_zone', zones.zone, locations.amount
    FROM locations
    JOIN IDENTIFIER(:database || '.zone') AS zones
        ON zones.locationid = locations.dropoff_location_id
)

SELECT
    question,
    row_number() OVER (
        PARTITION BY question ORDER BY round(sum(part), 2) DESC NULLS LAST, label NULLS LAST
    ) AS place,
    label,
    CAST(sum(part) AS DOUBLE) AS total
FROM parts
GROUP BY question, label
