-- One row per year, block and canonical party, with its greatest stored votes and seats.
SELECT
    election_year, block, coalesce(canonical, party) AS party_normalized,
    max(votes) AS votes, max(pr_wins) AS pr_wins
FROM pr_parties LEFT JOIN party_aliases ON alias = party
WHERE election_year IS NOT NULL AND block IS NOT NULL AND party IS NOT NULL
GROUP BY ALL
