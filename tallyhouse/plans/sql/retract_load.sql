WITH records AS ${district_records},
loaded AS ${conformed_records},
retracted AS (
    SELECT max(origin.file_name)
    FROM loaded
    WHERE regexp_matches(origin.file_name, '^raw/election_(2021|2024)_districts_')
    GROUP BY origin.file_name[:17]
)
SELECT * FROM districts
UNION ALL
SELECT * EXCLUDE (origin) FROM loaded WHERE origin.file_name NOT IN (SELECT * FROM retracted)
