-- The data lines of the landed district files, with their fields.
SELECT *, ${csv_fields} AS fields
FROM raw_lines
WHERE line_no <> 1 AND regexp_full_match(file_name, 'raw/election_[^/]*_districts_[^/]*\.csv')
