SELECT
    election_year, party_normalized,
    count(*) AS total_candidates,
    count(*) FILTER (win_smd) AS smd_winners,
    count(*) FILTER (win_pr) AS pr_winners,
    count(*) FILTER (win_smd OR win_pr) AS total_winners,
    sum(votes)::BIGINT AS total_votes,
    ${mean_share} AS avg_vote_share,
    round(10 * sum(age) / count(age)) / 10 AS avg_candidate_age,
    round(10 * sum(previous) / count(previous)) / 10 AS avg_previous_wins,
    round(10000 * count(*) FILTER (duplicate) / count(*)) / 100 AS duplicate_rate,
    round(10000 * count(*) FILTER (win_smd) / count(*)) / 100 AS smd_win_rate
FROM districts
GROUP BY ALL
