WITH parties AS (
    SELECT
        election_year, coalesce(area_type, 'unknown') AS area_type, party_normalized,
        count(*) AS candidates,
        count(*) FILTER (win_smd) AS winners,
        coalesce(sum(votes) FILTER (votes >= 0), 0)::BIGINT AS total_votes
    FROM ${candidacies} LEFT JOIN electorates USING (election_year, district_code)
    GROUP BY ALL
)
SELECT
    *,
    100 * total_votes / nullif(sum(total_votes) OVER (PARTITION BY election_year, area_type), 0)
        AS vote_share_pct
FROM parties
