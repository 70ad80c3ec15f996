-- The published files that have a header, with its stripped names.
SELECT
    source_id, election_year, data_type,
    list_transform(${csv_fields}, lambda name: regexp_replace(name, ${padding}, '', 'g')) AS names
FROM (SELECT *, regexp_replace(header_line, '^\x{FEFF}', '') AS line FROM source_files)
WHERE header_line <> ''
