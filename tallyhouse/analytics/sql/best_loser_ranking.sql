WITH runners AS (
    SELECT *, max(votes) OVER (PARTITION BY election_year, district_code) AS top_votes
    FROM ${candidacies}
)
SELECT
    election_year, district_code, name, block, party_normalized, votes,
    100 * votes / top_votes AS loser_ratio,
    rank() OVER (PARTITION BY election_year, block, party_normalized ORDER BY loser_ratio DESC)
        AS loser_rank,
    win_pr IS TRUE AS revived
FROM runners JOIN electorates USING (election_year, district_code)
WHERE duplicate AND win_smd IS NOT TRUE AND party_normalized IS NOT NULL
    AND votes >= 0 AND top_votes > 0 AND block IS NOT NULL
