-- The landed records, with what is not a text field packed into "origin".
SELECT {'record_id': record_id, 'landed_at': landed_at} AS origin, * EXCLUDE (record_id, landed_at)
FROM raw_candidates
