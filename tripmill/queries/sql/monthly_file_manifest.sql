WITH expected AS (
    SELECT
        unnest(['fhv', 'green', 'yellow']) AS service, 2019 AS file_year,
        printf('%02d', month) AS month_text
    FROM range(1, 13) AS months(month)
), named AS (
    SELECT
        *,
        service || '_tripdata_2019-' || month_text || '.csv.gz' AS file_name,
        service || '/2019/' || service || '_tripdata_2019-' || month_text || '.parquet' AS lake_path
    FROM expected
), counted AS (
    SELECT named.*, count(line_id) FILTER (trim(line_text, ' ') <> '') AS data_lines
    FROM named LEFT JOIN feed_lines USING (file_name)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN file_name NOT IN (SELECT file_name FROM feed_files) THEN 'missing'
        WHEN data_lines = 0 THEN 'empty'
        ELSE 'present'
    END AS status
FROM counted
