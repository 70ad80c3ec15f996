SELECT election_year, party_normalized, count(*) AS winners, sum(votes)::BIGINT AS total_votes
FROM districts
WHERE win_smd
GROUP BY ALL
