SELECT
    election_year, party_normalized,
    count(*) FILTER (win_smd) AS smd_winners,
    count(*) FILTER (win_pr AND win_smd IS NOT TRUE) AS revived,
    100 * revived / (smd_winners + revived) AS revived_pct,
    count(*) FILTER (duplicate AND win_smd IS NOT TRUE) AS dual_losers,
    100 * count(*) FILTER (duplicate AND win_smd IS NOT TRUE AND win_pr) / nullif(dual_losers, 0)
        AS rescue_pct
FROM districts
GROUP BY election_year, party_normalized
HAVING bool_or(win_smd OR win_pr)
