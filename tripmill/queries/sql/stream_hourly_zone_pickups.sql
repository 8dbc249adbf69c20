SELECT date_trunc('hour', pickup_time) AS hour_start, pulocationid, count(*) AS trips
FROM (
    SELECT DISTINCT
        * EXCLUDE (file_year, file_month),
        try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_time
    FROM raw_rows
    WHERE source = 'yellow' AND trip_distance > 0 AND fare_amount > 0
)
WHERE pickup_time::VARCHAR = pickup_datetime
GROUP BY ALL
