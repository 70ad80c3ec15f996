WITH fates AS (
    SELECT
        file_name, line_no, coalesce(reason, 'loaded') AS fate,
        min(file_name) OVER (PARTITION BY lines.line) < file_name AS seen_before
    FROM ${district_lines} AS lines LEFT JOIN ${quarantine_bad_lines} USING (file_name, line_no)
)
SELECT
    file_name,
    regexp_full_match(file_name, 'raw/election_[^/]*_districts_[^/]*\.csv') AS matched,
    count(*) FILTER (line_no <> 1) AS data_lines,
    count(*) FILTER (fate = 'loaded') AS loaded_lines,
    count(*) FILTER (fate = 'malformed') AS malformed_lines,
    count(*) FILTER (fate = 'infinite_number') AS infinite_lines,
    count(*) FILTER (fate = 'loaded' AND seen_before) AS relanded_lines
FROM raw_lines LEFT JOIN fates USING (file_name, line_no)
GROUP BY file_name
