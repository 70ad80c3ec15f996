SELECT
    election_year, status,
    count(*) AS candidates,
    count(*) FILTER (win_smd) AS smd_winners,
    count(*) FILTER (win_smd OR win_pr) AS total_winners,
    100 * smd_winners / candidates AS smd_win_rate,
    100 * total_winners / candidates AS overall_win_rate
FROM districts
GROUP BY election_year, status
