-- The good lines of all years, bound by header name.
SELECT
    split_part(file_name, '_', 1) AS service,
    file_name[-14:-11]::INT AS file_year,
    file_name[-9:-8]::INT AS file_month,
    cell['pickup_datetime'] AS pickup_datetime,
    cell['dropoff_datetime'] AS dropoff_datetime,
    cell['pulocationid']::BIGINT AS pulocationid,
    cell['dolocationid']::BIGINT AS dolocationid,
    cell['vendorid']::DOUBLE AS vendorid,
    cell['passenger_count']::DOUBLE AS passenger_count,
    cell['trip_distance']::DOUBLE AS trip_distance,
    cell['ratecodeid']::DOUBLE AS ratecodeid,
    cell['store_and_fwd_flag'] AS store_and_fwd_flag,
    cell['payment_type']::DOUBLE AS payment_type,
    cell['fare_amount']::DOUBLE AS fare_amount,
    cell['extra']::DOUBLE AS extra,
    cell['mta_tax']::DOUBLE AS mta_tax,
    cell['tip_amount']::DOUBLE AS tip_amount,
    cell['tolls_amount']::DOUBLE AS tolls_amount,
    cell['improvement_surcharge']::DOUBLE AS improvement_surcharge,
    cell['total_amount']::DOUBLE AS total_amount,
    cell['congestion_surcharge']::DOUBLE AS congestion_surcharge,
    cell['trip_type']::DOUBLE AS trip_type,
    cell['ehail_fee']::DOUBLE AS ehail_fee,
    cell['dispatching_base_num'] AS dispatching_base_num,
    cell['sr_flag']::DOUBLE AS sr_flag,
    cell['affiliated_base_number'] AS affiliated_base_number
FROM (
    SELECT
        file_name,
        map(
            [regexp_replace(lower(name), '^[lt]pep_', '') FOR name IN header],
            list_resize(cells, len(header))
        ) AS cell
    FROM checked_lines
    WHERE reason IS NULL
)
