SELECT
    *,
    sum(rows_loaded) OVER (PARTITION BY service ORDER BY file_year, file_month)::BIGINT
        AS table_rows
FROM (
    SELECT
        source AS service, file_year, file_month,
        count(*) FILTER (billable AND bad_column IS NULL) AS rows_loaded
    FROM screened_rows
    WHERE source <> 'reissues'
    GROUP BY ALL
)
