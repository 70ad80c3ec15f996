WITH shares AS (
    SELECT
        election_year, party_normalized, sum(votes)::BIGINT AS total_votes,
        100 * sum(votes) / nullif(sum(sum(votes)) OVER (PARTITION BY election_year), 0)
            AS vote_share_pct
    FROM districts
    WHERE election_year IS NOT NULL
    GROUP BY election_year, party_normalized
)
SELECT
    *,
    lag(election_year) OVER over_time AS previous_year,
    total_votes - lag(total_votes) OVER over_time AS vote_change,
    vote_share_pct - lag(vote_share_pct) OVER over_time AS share_change
FROM shares
WINDOW over_time AS (PARTITION BY party_normalized ORDER BY election_year)
