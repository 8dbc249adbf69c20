-- The non-blank lines of the archive: `fields` as written, and `cells` with missing tokens as null.
SELECT
    *,
    [
        if(field IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, field)
        FOR field IN fields
    ] AS cells
FROM (
    SELECT
        line_id, file_name, line_text,
        string_split(header_line, ',') AS header,
        [
            if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')
        ] AS fields
    FROM delivered_lines
    WHERE trim(line_text, ' ') <> ''
)
