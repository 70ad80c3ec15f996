SELECT
    election_year, area_level, prefecture_code,
    count(*) AS parties,
    1 / sum(pow(vote_share_pct / 100, 2)) AS effective_parties_by_votes,
    1 / sum(pow(seat_share_pct / 100, 2)) AS effective_parties_by_seats,
    sqrt(sum(pow(seat_share_pct - vote_share_pct, 2)) / 2) AS disproportionality,
    100 * sum(losing_votes) / nullif(sum(total_votes), 0) AS losing_votes_pct
FROM ${seat_vote_gap}
GROUP BY ALL
