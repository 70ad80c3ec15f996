WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY election_year, district_code, name, party_normalized, votes
        ORDER BY win_smd DESC NULLS LAST
    ) = 1 AS is_first
    FROM districts
)
SELECT
    election_year, party_normalized,
    count(*) AS stored_rows,
    count(*) FILTER (is_first) AS unique_rows,
    count(*) FILTER (win_smd) AS stored_winners,
    count(*) FILTER (win_smd AND is_first) AS unique_winners,
    sum(votes)::BIGINT AS stored_votes,
    (sum(votes) FILTER (is_first))::BIGINT AS unique_votes,
    100 * (stored_votes - unique_votes) / nullif(unique_votes, 0) AS vote_inflation_pct
FROM numbered
GROUP BY election_year, party_normalized
