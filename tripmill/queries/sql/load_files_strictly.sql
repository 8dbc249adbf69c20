SELECT
    source AS service, file_year, file_month,
    CASE
        WHEN source <> 'fhv' AND count(ratecodeid) = 0 THEN 'no_rate_code'
        WHEN bool_or(billable AND bad_column LIKE '%time') THEN 'unreadable_time'
        WHEN bool_or(billable AND bad_column IS NOT NULL) THEN 'not_an_integer'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', count(*) FILTER (billable), 0) AS rows_stored
FROM screened_rows
WHERE source <> 'reissues'
GROUP BY source, file_year, file_month
