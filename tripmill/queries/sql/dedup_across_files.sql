SELECT
    * EXCLUDE (file_no),
    (min(file_no) // 100)::INT AS file_year,
    (min(file_no) % 100)::INT AS file_month,
    count(*) AS copies,
    count(DISTINCT file_no) AS file_count
FROM (
    SELECT * EXCLUDE (source, file_year, file_month), file_year * 100 + file_month AS file_no
    FROM yellow_feed_rows
    WHERE source = 'yellow'
)
GROUP BY ALL
