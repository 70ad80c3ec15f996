SELECT
    origin.file_name,
    try_strptime(regexp_extract(origin.file_name, '(\d{8}_\d{6})\.csv$', 1), '%Y%m%d_%H%M%S')
        AT TIME ZONE 'UTC' AS landed_at,
    * EXCLUDE (origin)
FROM ${district_records}
