WITH sources AS (
    SELECT
        *,
        list_transform([
            'prefecture', 'dist_no', 'district', 'name', 'yomi', 'lastname', 'firstname', 'last_kana',
            'first_kana', 'age', 'party', 'recommended', 'status', 'previous', 'duplicate', 'win_smd',
            'win_pr', 'votes', if(list_contains(names, 'vshare'), 'vshare', 'votshare')
        ], lambda name: fields[list_position(names, name)]) AS aligned
    FROM ${tidied_source_lines}
    WHERE data_type = 'districts'
),
lines AS (
    SELECT source_id AS file_name, line_id AS line_no, aligned || [data_type, election_year::VARCHAR] AS fields
    FROM sources
    WHERE list_count(aligned) > 0
),
records AS ${bound_fields}
SELECT * EXCLUDE (origin)
FROM ${conformed_records}
