SELECT
    source AS service, file_year, file_month, commonest_code AS mode_code,
    count(*) FILTER (ratecodeid = commonest_code) AS mode_rows,
    count(ratecodeid) AS coded_rows,
    count(*) - count(ratecodeid) AS missing_rows
FROM screened_rows
WHERE source IN ('green', 'yellow')
GROUP BY ALL
