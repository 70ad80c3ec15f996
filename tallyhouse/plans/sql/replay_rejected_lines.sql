WITH malformed AS (
    SELECT
        file_name, line_no, fields AS written,
        [regexp_replace(regexp_replace(f, ${padding}, '', 'g'), '^(NA|nan|None)$', '') FOR f IN fields] AS bare,
        array_to_string(fields[18:-4], ',') AS joined_votes,
        regexp_extract(line, '^((?:(?:"(?:[^"]|"")*"|[^",]*),){21})', 1)[:-2] AS line
    FROM ${district_lines}
    WHERE len(fields) IS DISTINCT FROM 21
),
lines AS (
    SELECT
        file_name, line_no, ${csv_fields} AS leading_fields,
        CASE
            WHEN written[-2] = 'districts' AND regexp_full_match(joined_votes, '[0-9]{1,3}(,[0-9]{3})+')
                AND list_bool_and([regexp_matches(f, '^$|^[-+.]?[0-9０-９]') FOR f IN [bare[10], bare[14], bare[-3]]])
                AND list_has_all(['', '0', '1', '0.0', '1.0', 'true', 'false'], bare[15:17])
                AND bare[13] IN ('', '新', '前', '元') AND NOT regexp_full_match(written[11], '[0-9]+')
                THEN written[:17] || [joined_votes] || written[-3:]
            WHEN leading_fields[20] = 'districts' THEN leading_fields
        END AS fields
    FROM malformed
),
records AS ${bound_fields}
SELECT * EXCLUDE (origin)
FROM ${conformed_records}
WHERE regexp_extract(origin.file_name, '/election_([0-9]+)_[^/]*$', 1) IN ('', election_year::VARCHAR)
