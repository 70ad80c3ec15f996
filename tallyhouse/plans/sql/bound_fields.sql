-- The relation "lines", where of the right width, as district records, with their place in "origin".
SELECT
    {'file_name': file_name, 'line_no': line_no} AS origin,
    nullif(fields[1], '') AS prefecture,
    nullif(fields[2], '') AS dist_no,
    nullif(fields[3], '') AS district,
    nullif(fields[4], '') AS name,
    nullif(fields[5], '') AS yomi,
    nullif(fields[6], '') AS lastname,
    nullif(fields[7], '') AS firstname,
    nullif(fields[8], '') AS last_kana,
    nullif(fields[9], '') AS first_kana,
    nullif(fields[10], '') AS age,
    nullif(fields[11], '') AS party,
    nullif(fields[12], '') AS recommended,
    nullif(fields[13], '') AS status,
    nullif(fields[14], '') AS previous,
    nullif(fields[15], '') AS duplicate,
    nullif(fields[16], '') AS win_smd,
    nullif(fields[17], '') AS win_pr,
    nullif(fields[18], '') AS votes,
    nullif(fields[19], '') AS vshare,
    nullif(fields[20], '') AS data_type,
    nullif(fields[21], '') AS election_year
FROM lines
WHERE len(fields) = 21
