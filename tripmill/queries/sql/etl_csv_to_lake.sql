SELECT * FROM landed_rows WHERE file_year = 2019
