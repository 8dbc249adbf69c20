SELECT
    source AS service, file_year, file_month,
    sum(copies)::BIGINT AS rows_read,
    count(*) AS rows_distinct,
    count(*) FILTER (billable) AS rows_valid,
    count(bad_column) FILTER (billable) AS rows_quarantined,
    rows_valid - rows_quarantined AS rows_loaded
FROM screened_rows
WHERE source <> 'reissues'
GROUP BY source, file_year, file_month
