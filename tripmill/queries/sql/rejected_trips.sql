SELECT
    source AS service, file_year, file_month,
    pickup_datetime AS pickup_text, dropoff_datetime AS dropoff_text,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    bad_column,
    if(bad_column LIKE '%time', 'unreadable_time', 'not_an_integer') AS reason
FROM screened_rows
WHERE source <> 'reissues' AND billable AND bad_column IS NOT NULL
