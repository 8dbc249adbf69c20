WITH earlier AS (
    SELECT file_name, [header_line] || list(line_text ORDER BY line_id) AS old_text
    FROM feed_files LEFT JOIN feed_lines USING (file_name) GROUP BY file_name, header_line
), later AS (
    SELECT file_name, [header_line] || list(line_text ORDER BY line_id) AS new_text
    FROM feed_reissue_files LEFT JOIN feed_reissue_lines USING (file_name)
    GROUP BY file_name, header_line
), files AS (
    SELECT
        file_name, split_part(file_name, '_', 1) AS service,
        file_name[-14:-11]::INT AS file_year, file_name[-9:-8]::INT AS file_month,
        CASE
            WHEN new_text IS NULL THEN 'kept'
            WHEN old_text IS NULL THEN 'new'
            WHEN old_text = new_text THEN 'unchanged'
            ELSE 'replaced'
        END AS action
    FROM earlier FULL JOIN later USING (file_name)
    WHERE file_name SIMILAR TO '(fhv|green|yellow)_tripdata_\d{4}-(0[1-9]|1[0-2])\.csv\.gz'
)
SELECT
    service, file_year, file_month, action, coalesce(COLUMNS('^rows_|_lines$'), 0), total_amount
FROM files
LEFT JOIN (
    SELECT service, file_year, file_month, count(*) AS rows_before FROM first_trips GROUP BY ALL
) USING (service, file_year, file_month)
LEFT JOIN (
    SELECT file_name, count(reason) AS rejected_lines, count(*) - count(reason) AS rows_landed
    FROM checked_lines GROUP BY ALL
) USING (file_name)
LEFT JOIN (
    SELECT service, file_year, file_month,
           count(*) AS rows_loaded, sum(total_amount) AS total_amount
    FROM trips GROUP BY ALL
) USING (service, file_year, file_month)
