SELECT
    election_year, party_normalized, total_candidates, smd_winners, pr_winners,
    smd_winners + pr_winners AS total_winners,
    total_votes, avg_vote_share, avg_candidate_age AS avg_age, smd_win_rate,
    round(total_votes / total_candidates) AS votes_per_candidate
FROM ${party_summary}
