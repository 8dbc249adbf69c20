SELECT 'season' AS dimension, season AS label, count(pickup_time) AS trips
FROM trips GROUP BY season
UNION ALL
SELECT 'pickup_timeofday', pickup_timeofday, count(*) FROM trips GROUP BY pickup_timeofday
UNION ALL
SELECT 'day_of_week', day_of_week, count(*) FROM trips GROUP BY day_of_week
