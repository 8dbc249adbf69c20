SELECT
    service, file_year, file_month,
    count(*) AS row_count,
    count(dolocationid) AS located_rows,
    sum(total_amount) AS total_amount
FROM landed_rows
GROUP BY service, file_year, file_month
