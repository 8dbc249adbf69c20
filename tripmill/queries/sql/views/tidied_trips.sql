-- For-hire trips with both base numbers trimmed and their ASCII letters in upper case.
SELECT
    * EXCLUDE (letters),
    nullif(translate(trim(dispatching_base_num, ' '), letters, upper(letters)), '') AS base,
    nullif(translate(trim(affiliated_base_num, ' '), letters, upper(letters)), '') AS car_base
FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS letters FROM fhv_trips)
