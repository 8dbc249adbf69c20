SELECT
    dispatching_base_num, pickup_time, affiliated_base_num,
    CASE
        WHEN car_base IS NULL THEN 'MISSING'
        WHEN car_base SIMILAR TO '[A-Z][0-9]+' THEN car_base
        ELSE 'INVALID'
    END AS base_code,
    file_year, file_month
FROM tidied_trips
