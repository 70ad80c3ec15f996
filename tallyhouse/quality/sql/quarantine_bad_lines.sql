WITH records AS ${district_records},
checked AS (SELECT origin.file_name, origin.line_no, infinite FROM ${cleaned_records})
SELECT
    file_name, line_no, line,
    CASE WHEN infinite THEN 'infinite_number' ELSE 'malformed' END AS reason
FROM ${district_lines} LEFT JOIN checked USING (file_name, line_no)
WHERE infinite IS NOT FALSE
