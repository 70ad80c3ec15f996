WITH both_sides AS (
    SELECT election_year, coalesce(canonical, party_normalized) AS party, votes AS smd, 0 AS pr
    FROM ${candidacies} LEFT JOIN party_aliases ON alias = party_normalized
    WHERE party_normalized IS NOT NULL
    UNION ALL
    SELECT election_year, party_normalized, 0, votes FROM ${list_tallies}
),
parties AS (
    SELECT
        election_year, party AS party_normalized,
        coalesce(sum(smd), 0)::BIGINT AS smd_votes, coalesce(sum(pr), 0)::BIGINT AS pr_votes
    FROM both_sides
    GROUP BY ALL
)
SELECT
    *,
    pr_votes - smd_votes AS vote_gap,
    100 * smd_votes / nullif(sum(smd_votes) OVER election, 0) AS smd_share_pct,
    100 * pr_votes / nullif(sum(pr_votes) OVER election, 0) AS pr_share_pct
FROM parties
WINDOW election AS (PARTITION BY election_year)
