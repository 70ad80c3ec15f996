-- The relation "records" with its 21 fields stripped, and empty ones null.
SELECT
    origin,
    nullif(regexp_replace(COLUMNS(* EXCLUDE (origin)), ${padding}, '', 'g'), '')
FROM records
