WITH files AS (
    SELECT
        service, file_year, file_month, count(*) AS trips, median(fare) AS median_fare,
        list(fare) AS fares,
        lag(fares) OVER (PARTITION BY service ORDER BY file_year, file_month) AS earlier
    FROM metered_trips
    GROUP BY service, file_year, file_month
)
SELECT
    * EXCLUDE (fares, earlier),
    list_max([
        abs(
            len([fare FOR fare IN fares IF fare <= step]) / len(fares)
            - len([fare FOR fare IN earlier IF fare <= step]) / len(earlier)
        )
        FOR step IN list_distinct(list_concat(fares, earlier))
    ]) AS drift
FROM files
