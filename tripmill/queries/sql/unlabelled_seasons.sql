SELECT
    service, file_year, file_month,
    CASE (pickup_time::DATE BETWEEN '2018-12-01' AND '2019-12-31')::INT
        + (dropoff_time::DATE BETWEEN '2018-12-01' AND '2019-12-31')::INT
        WHEN 0 THEN 'outside_ranges'
        WHEN 1 THEN 'one_end_outside'
        WHEN 2 THEN 'crosses_edge'
        ELSE 'missing_time'
    END AS reason,
    count(*) AS trips
FROM trips
WHERE season = '0'
GROUP BY ALL
