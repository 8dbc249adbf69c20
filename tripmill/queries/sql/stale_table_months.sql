WITH stored AS (SELECT * EXCLUDE (service) FROM yellow_rows WHERE service = 'yellow')
SELECT
    file_year, file_month,
    count(*) FILTER (kind = 'stored') AS stored_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'surplus') AS surplus_rows
FROM (
    SELECT 'stored' AS kind, * FROM stored
    UNION ALL
    SELECT 'missing', * FROM (SELECT * FROM replaced_trips EXCEPT ALL SELECT * FROM stored)
    UNION ALL
    SELECT 'surplus', * FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM replaced_trips)
)
GROUP BY ALL
