-- The lines of properly named files, with the reason and the column for which each is refused.
WITH named AS (
    SELECT * FROM feed_cells
    WHERE file_name SIMILAR TO '(fhv|green|yellow)_tripdata_\d{4}-(0[1-9]|1[0-2])\.csv\.gz'
), faults AS (
    SELECT
        line_id, place, name,
        CASE
            WHEN split_part(file_name, '_', 1) || ' ' || lower(name)
                NOT IN (SELECT service || ' ' || column_name FROM declared_columns) THEN NULL
            WHEN lower(name) SIMILAR TO '.*(datetime|fwd_flag|base_num|base_number)' THEN NULL
            WHEN cell NOT SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' THEN 'not_a_number'
            WHEN lower(name) LIKE '%locationid'
                AND (cell::DOUBLE <> floor(cell::DOUBLE) OR abs(cell::DOUBLE) > 2 ** 63)
                THEN 'not_an_integer'
        END AS fault
    FROM (
        SELECT line_id, file_name, unnest(header) AS name, unnest(cells) AS cell,
               generate_subscripts(header, 1) AS place
        FROM named
    )
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY place) = 1
)
SELECT
    named.*,
    if(len(cells) > len(header), 'too_many_fields', fault) AS reason,
    if(len(cells) > len(header), NULL, name) AS bad_column
FROM named LEFT JOIN faults USING (line_id)
