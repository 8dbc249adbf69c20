WITH headed AS (
    SELECT
        file_name,
        generate_subscripts(string_split(header_line, ','), 1)::INT AS column_no,
        unnest(string_split(header_line, ',')) AS column_name
    FROM feed_files
), observed AS (
    SELECT headed.*, line_id, cells[column_no] AS cell
    FROM headed
    LEFT JOIN (SELECT * FROM feed_cells WHERE len(cells) <= len(header)) USING (file_name)
)
SELECT
    file_name, column_no, column_name,
    CASE
        WHEN count(line_id) = 0 THEN 'string'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?\d+') = count(line_id)
            THEN 'bigint'
        WHEN count(*) FILTER (cell NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') = 0
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_id) - count(cell) AS missing_values
FROM observed
GROUP BY file_name, column_no, column_name
