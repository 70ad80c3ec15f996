WITH records AS ${landed_records}
SELECT origin.record_id, * EXCLUDE (origin, infinite)
FROM ${cleaned_records}
WHERE NOT infinite
