-- Each file's distinct rows with their filled rate code and what cleaning finds in them.
WITH counted AS (
    SELECT COLUMNS(*), count(*) AS copies FROM raw_rows GROUP BY ALL
), commonest AS (
    SELECT source, file_year, file_month, ratecodeid AS commonest_code
    FROM counted
    WHERE ratecodeid IS NOT NULL
    GROUP BY source, file_year, file_month, ratecodeid
    QUALIFY row_number() OVER (
        PARTITION BY source, file_year, file_month ORDER BY count(*) DESC, ratecodeid
    ) = 1
)
SELECT
    *,
    coalesce(ratecodeid, commonest_code) AS filled_code,
    try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_time,
    try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_time,
    source = 'fhv' OR coalesce(trip_distance > 0 AND fare_amount > 0, false) AS billable,
    CASE
        WHEN pickup_time::VARCHAR IS DISTINCT FROM pickup_datetime THEN 'pickup_time'
        WHEN dropoff_time::VARCHAR IS DISTINCT FROM dropoff_datetime THEN 'dropoff_time'
        WHEN vendorid % 1 <> 0 THEN 'vendor_id'
        WHEN passenger_count % 1 <> 0 THEN 'passengers'
        WHEN filled_code % 1 <> 0 THEN 'rate_code_id'
        WHEN payment_type % 1 <> 0 THEN 'payment_type'
    END AS bad_column
FROM counted LEFT JOIN commonest USING (source, file_year, file_month)
