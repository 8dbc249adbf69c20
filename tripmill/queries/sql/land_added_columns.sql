WITH good AS (
    SELECT *, split_part(file_name, '_', 1) AS service, [lower(name) FOR name IN header] AS names
    FROM checked_lines WHERE reason IS NULL
), cells AS (
    SELECT line_id, service, unnest(names) AS column_name, unnest(cells) AS cell FROM good
), declared AS (
    SELECT line_id, map(list(regexp_replace(column_name, '^[lt]pep_', '')), list(cell)) AS own
    FROM cells JOIN declared_columns USING (service, column_name)
    GROUP BY line_id
), added AS (
    SELECT line_id, column_name, cell
    FROM cells ANTI JOIN declared_columns USING (service, column_name)
)
SELECT
    service, file_name[-14:-11]::INT AS file_year, file_name[-9:-8]::INT AS file_month,
    own['pickup_datetime'] AS pickup_datetime, own['dropoff_datetime'] AS dropoff_datetime,
    own['pulocationid']::BIGINT AS pulocationid, own['dolocationid']::BIGINT AS dolocationid,
    own['total_amount']::DOUBLE AS total_amount, own['sr_flag']::DOUBLE AS sr_flag,
    column_name, cell
FROM good LEFT JOIN declared USING (line_id) LEFT JOIN added USING (line_id)
