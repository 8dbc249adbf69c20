-- The raw tables once each service's later delivery has replaced its files.
SELECT * EXCLUDE (delivery)
FROM (
    SELECT 'fhv' AS source, 1 AS delivery, * FROM fhv_raw
    UNION ALL BY NAME
    SELECT 'fhv' AS source, 2 AS delivery, * FROM fhv_reissues
    UNION ALL BY NAME
    SELECT 'green' AS source, 1 AS delivery, COLUMNS('(?:lpep_)?(.*)') AS '\1' FROM green_raw
    UNION ALL BY NAME
    SELECT 'green' AS source, 2 AS delivery, COLUMNS('(?:lpep_)?(.*)') AS '\1' FROM green_reissues
    UNION ALL BY NAME
    SELECT 'yellow' AS source, 1 AS delivery, COLUMNS('(?:tpep_)?(.*)') AS '\1' FROM yellow_raw
    UNION ALL BY NAME
    SELECT 'yellow' AS source, 2 AS delivery, COLUMNS('(?:tpep_)?(.*)') AS '\1' FROM yellow_reissues
)
QUALIFY delivery = max(delivery) OVER (PARTITION BY source, file_year, file_month)
