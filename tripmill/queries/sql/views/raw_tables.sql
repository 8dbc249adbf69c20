-- The raw tables together, each named as the `source` of its rows.
SELECT 'fhv' AS source, * FROM fhv_raw
UNION ALL BY NAME
SELECT 'green' AS source, COLUMNS('(?:lpep_)?(.*)') AS '\1' FROM green_raw
UNION ALL BY NAME
SELECT 'yellow' AS source, COLUMNS('(?:tpep_)?(.*)') AS '\1' FROM yellow_raw
UNION ALL BY NAME
SELECT 'reissues' AS source, COLUMNS('(?:tpep_)?(.*)') AS '\1' FROM yellow_reissues
