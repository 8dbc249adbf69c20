SELECT *, trips / sum(trips) OVER (PARTITION BY service, file_year, file_month) AS share
FROM (
    SELECT
        service, file_year, file_month,
        date_diff('month', pickup_time::DATE, make_date(file_year, file_month, 1))::INT
            AS months_late,
        count(*) AS trips
    FROM trips
    GROUP BY ALL
)
