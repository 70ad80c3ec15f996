WITH header_columns AS (
    SELECT source_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM ${readable_sources}
),
cells AS (
    SELECT source_id, column_no, column_name, line_id, nullif(fields[column_no], '') AS cell
    FROM header_columns LEFT JOIN ${tidied_source_lines} USING (source_id)
)
SELECT
    source_id, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
            AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?|\d*\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(line_id) - count(cell) AS missing_count
FROM cells
GROUP BY source_id, column_no, column_name
