WITH files AS (
    SELECT
        delivery, file_name, split_part(file_name, '_', 1) AS service,
        string_split(lower(header_line), ',') AS names,
        count(*) FILTER (trim(line_text, ' ') <> '') AS lines_affected
    FROM (
        SELECT 1 AS delivery, * FROM feed_files LEFT JOIN feed_lines USING (file_name)
        UNION ALL
        SELECT 2, * FROM feed_reissue_files LEFT JOIN feed_reissue_lines USING (file_name)
    )
    WHERE file_name SIMILAR TO '(fhv|green|yellow)_tripdata_\d{4}-(0[1-9]|1[0-2])\.csv\.gz'
    GROUP BY ALL
), headed AS (
    SELECT delivery, file_name, lines_affected,
           unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS header_no
    FROM files
)
SELECT
    delivery, file_name, column_name,
    CASE
        WHEN header_no IS NULL THEN 'lacking'
        WHEN declared_no IS NULL THEN 'added'
        WHEN row_number() OVER (alike ORDER BY header_no)
            <> row_number() OVER (alike ORDER BY declared_no) THEN 'moved'
    END AS drift,
    declared_no, header_no, lines_affected
FROM files JOIN declared_columns USING (service)
FULL JOIN headed USING (delivery, file_name, lines_affected, column_name)
WINDOW alike AS (PARTITION BY delivery, file_name, header_no + declared_no IS NULL)
QUALIFY drift IS NOT NULL
