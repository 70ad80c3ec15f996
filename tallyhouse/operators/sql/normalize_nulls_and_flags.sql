WITH records AS ${landed_records},
nulled AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('NA', 'nan', 'None') THEN COLUMNS(*) END
    FROM ${stripped_records}
)
SELECT origin.record_id, * EXCLUDE (origin) REPLACE (
    ${flag_values}[duplicate] AS duplicate,
    ${flag_values}[win_smd] AS win_smd,
    ${flag_values}[win_pr] AS win_pr
)
FROM nulled
