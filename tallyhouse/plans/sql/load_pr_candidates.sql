SELECT
    texts[1] AS block,
    texts[2] AS party,
    coalesce(canonical, texts[2]) AS party_normalized,
    texts[3] AS name,
    try_cast(trunc(decimals[4]) AS BIGINT) AS rank,
    ${flag_values}[texts[5]] AS win_pr,
    texts[6] AS data_type,
    wholes[7] AS election_year
FROM ${party_list_lines} LEFT JOIN party_aliases ON alias = texts[2]
WHERE regexp_full_match(file_name, 'raw/election_[^/]*_pr_candidates_[^/]*\.csv')
    AND isinf(decimals[4]) IS NOT TRUE
