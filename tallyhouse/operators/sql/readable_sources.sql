-- The published files in which every line fits the header.
SELECT *
FROM ${source_headers} AS source
WHERE names IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM (SELECT source_id, ${csv_fields} AS fields FROM source_lines) AS lines
    WHERE lines.source_id = source.source_id AND (fields IS NULL OR len(fields) > len(names))
)
