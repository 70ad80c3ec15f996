SELECT
    line_id,
    fields[list_position(names, 'prefecture')] AS prefecture,
    fields[list_position(names, 'dist_no')] AS dist_no,
    fields[list_position(names, 'district')] AS district,
    fields[list_position(names, 'name')] AS name,
    fields[list_position(names, 'yomi')] AS yomi,
    fields[list_position(names, 'lastname')] AS lastname,
    fields[list_position(names, 'firstname')] AS firstname,
    fields[list_position(names, 'last_kana')] AS last_kana,
    fields[list_position(names, 'first_kana')] AS first_kana,
    fields[list_position(names, 'age')] AS age,
    fields[list_position(names, 'party')] AS party,
    fields[list_position(names, 'recommended')] AS recommended,
    fields[list_position(names, 'status')] AS status,
    fields[list_position(names, 'previous')] AS previous,
    fields[list_position(names, 'duplicate')] AS duplicate,
    fields[list_position(names, 'win_smd')] AS win_smd,
    fields[list_position(names, 'win_pr')] AS win_pr,
    fields[list_position(names, 'votes')] AS votes,
    fields[list_position(names, 'vshare')] AS vshare,
    data_type, election_year
FROM ${tidied_source_lines}
WHERE data_type = 'districts'
