-- The yellow table once the later delivery has replaced its files.
SELECT * EXCLUDE (service)
FROM yellow_rows
WHERE service = 'reissues'
   OR file_year * 100 + file_month NOT IN (SELECT file_year * 100 + file_month FROM yellow_reissues)
