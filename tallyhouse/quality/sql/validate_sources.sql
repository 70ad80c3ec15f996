WITH layouts (data_type, expected) AS (
    VALUES
        ('districts', [
            'prefecture', 'dist_no', 'district', 'name', 'yomi', 'lastname', 'firstname',
            'last_kana', 'first_kana', 'age', 'party', 'recommended', 'status', 'previous',
            'duplicate', 'win_smd', 'win_pr', 'votes', 'vshare'
        ]),
        ('pr_candidates', ['block', 'party', 'name', 'rank', 'win_pr']),
        ('pr_parties', ['block', 'party', 'votes', 'vshare', 'pr_wins'])
),
lines AS (SELECT source_id, line_id, len(${csv_fields}) AS width FROM source_lines)
SELECT
    source_id,
    coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(names, n)), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(names, lambda n: NOT list_contains(expected, n)), ','), '')
        AS unexpected_columns,
    names = expected AS header_ok,
    count(line_id) AS line_count,
    count(line_id) FILTER (width IS NULL) AS broken_lines,
    count(line_id) FILTER (width < len(names)) AS short_lines,
    count(line_id) FILTER (width > len(names)) AS long_lines
FROM ${source_headers} JOIN layouts USING (data_type) LEFT JOIN lines USING (source_id)
GROUP BY source_id, names, expected
