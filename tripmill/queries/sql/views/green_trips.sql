SELECT * EXCLUDE (service, dispatching_base_num, sr_flag, affiliated_base_num)
FROM loaded_rows
WHERE service = 'green'
