-- All raw rows by the table that is their `source`, with NaN as null and one name for each time.
SELECT
    source, file_year, file_month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    store_and_fwd_flag, dispatching_base_num, affiliated_base_number,
    if(
        isnan(COLUMNS('vendorid|count|distance|codeid|type|amount|extra|tax|charge|fee|sr_flag')),
        NULL,
        COLUMNS('vendorid|count|distance|codeid|type|amount|extra|tax|charge|fee|sr_flag')
    )
FROM raw_tables
