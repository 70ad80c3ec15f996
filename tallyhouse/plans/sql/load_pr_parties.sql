SELECT
    texts[1] AS block,
    texts[2] AS party,
    coalesce(canonical, texts[2]) AS party_normalized,
    try_cast(trunc(decimals[3]) AS BIGINT) AS votes,
    CASE WHEN isfinite(decimals[4]) THEN decimals[4] END AS vshare,
    try_cast(trunc(decimals[5]) AS BIGINT) AS pr_wins,
    texts[6] AS data_type,
    wholes[7] AS election_year
FROM ${party_list_lines} LEFT JOIN party_aliases ON alias = texts[2]
WHERE regexp_full_match(file_name, 'raw/election_[^/]*_pr_parties_[^/]*\.csv')
    AND (isinf(decimals[3]) OR isinf(decimals[5])) IS NOT TRUE
