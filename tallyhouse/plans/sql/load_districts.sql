WITH records AS ${district_records}
SELECT * EXCLUDE (origin)
FROM ${conformed_records}
