WITH tagged AS (
    SELECT
        *,
        names || list_filter(['data_type', 'election_year'], lambda tag: NOT list_contains(names, tag))
            AS landed_names
    FROM ${tidied_source_lines}
    WHERE data_type = 'districts'
),
landed AS (
    SELECT list_transform(landed_names, lambda name, position: CASE position
        WHEN list_position(landed_names, 'data_type') THEN data_type
        WHEN list_position(landed_names, 'election_year') THEN election_year::VARCHAR
        ELSE '"' || replace(coalesce(fields[position], ''), '"', '""') || '"'
    END) AS fields
    FROM tagged
),
raw_lines AS (
    SELECT
        'raw/election_all_districts_now.csv' AS file_name, 2 AS line_no,
        array_to_string(fields, ',') AS line
    FROM landed
),
districts AS ${load_districts}
SELECT * FROM ${party_performance}
