-- The lines of the readable files that have a value, with missing fields null and others stripped.
WITH nulled AS (
    SELECT
        line_id, source_id,
        list_transform(${csv_fields}, lambda field: CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field END) AS fields
    FROM source_lines
)
SELECT
    source.*, line_id,
    list_transform(fields, lambda field: regexp_replace(field, ${padding}, '', 'g')) AS fields
FROM nulled JOIN ${readable_sources} AS source USING (source_id)
WHERE list_count(fields) > 0
