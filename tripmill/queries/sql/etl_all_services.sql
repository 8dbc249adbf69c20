SELECT 'taxi' AS service, 'zone' AS table_name, count(*) AS row_count, 2 AS column_count
FROM zone_lookup
UNION ALL
SELECT 'fhv', 'fhv_tripdata', count(*), 14 FROM trips WHERE service = 'fhv'
UNION ALL
SELECT 'green', 'green_tripdata', count(*), 25 FROM trips WHERE service = 'green'
UNION ALL
SELECT 'yellow', 'yellow_tripdata', count(*), 25 FROM trips WHERE service = 'yellow'
