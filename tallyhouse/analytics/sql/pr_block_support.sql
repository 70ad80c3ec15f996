WITH shares AS (
    SELECT
        *, 100 * votes / nullif(sum(votes) OVER (PARTITION BY election_year, block), 0) AS support_pct
    FROM ${list_tallies}
)
SELECT
    *,
    lag(election_year) OVER over_time AS previous_year,
    support_pct - lag(support_pct) OVER over_time AS support_change
FROM shares
WINDOW over_time AS (PARTITION BY block, party_normalized ORDER BY election_year)
