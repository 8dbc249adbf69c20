WITH cells AS (
    UNPIVOT (
        SELECT 'fhv' AS service, file_year, file_month,
               [COLUMNS(* EXCLUDE (file_year, file_month))::VARCHAR]
        FROM fhv_raw
        UNION ALL BY NAME
        SELECT 'green' AS service, file_year, file_month,
               [COLUMNS(* EXCLUDE (file_year, file_month))::VARCHAR]
        FROM green_raw
        UNION ALL BY NAME
        SELECT 'yellow' AS service, file_year, file_month,
               [COLUMNS(* EXCLUDE (file_year, file_month))::VARCHAR]
        FROM yellow_raw
    ) ON COLUMNS(* EXCLUDE (service, file_year, file_month)) INTO NAME column_name VALUE cell
), typed AS (
    SELECT
        *,
        column_name SIMILAR TO '.*(datetime|fwd_flag|base_num|base_number)' AS is_text,
        if(is_text, cell[1], NULL) AS text,
        if(is_text, NULL, nullif(cell[1]::DOUBLE, 'NaN'::DOUBLE)) AS number
    FROM cells
)
SELECT
    service, file_year, file_month, column_name,
    count(*) AS row_count,
    count(*) - count(text) - count(number) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    min(number) AS min_value,
    max(number) AS max_value,
    max(length(text))::INT AS max_length
FROM typed
GROUP BY ALL
