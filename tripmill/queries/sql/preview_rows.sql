SELECT file_name, row_no, column_no, column_name, nullif(fields[column_no], '') AS cell
FROM (
    SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id)::INT AS row_no
        FROM feed_cells
        QUALIFY row_no <= 5
    )
)
