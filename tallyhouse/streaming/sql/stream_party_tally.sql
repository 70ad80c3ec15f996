SELECT
    election_year, party_normalized,
    count(*) AS candidates,
    count(*) FILTER (win_smd) AS smd_winners,
    count(*) FILTER (win_smd OR win_pr) AS total_winners,
    sum(votes)::BIGINT AS total_votes
FROM ${stream_latest_results}
GROUP BY ALL
