-- The landed year 2019, to stand in for the raw rows.
SELECT * RENAME (service AS source) FROM landed_rows WHERE file_year = 2019
