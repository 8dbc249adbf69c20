-- Each service's feed columns in the order in which they are published.
SELECT service, column_name,
       (row_number() OVER (PARTITION BY service ORDER BY place))::INT AS declared_no
FROM (
    SELECT 'fhv' AS service, column_name, row_number() OVER () AS place FROM (DESCRIBE fhv_raw)
    UNION ALL SELECT 'green', column_name, row_number() OVER () FROM (DESCRIBE green_raw)
    UNION ALL SELECT 'yellow', column_name, row_number() OVER () FROM (DESCRIBE yellow_raw)
)
WHERE column_name NOT IN ('file_year', 'file_month')
