WITH records AS ${landed_records}
SELECT origin.record_id, origin.landed_at, * EXCLUDE (origin)
FROM ${conformed_records}
