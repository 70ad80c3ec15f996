WITH tallies AS (
    SELECT
        *, greatest(coalesce(pr_wins, 0), 0) AS reported_seats,
        (sum(reported_seats) OVER (PARTITION BY election_year, block))::BIGINT AS seats
    FROM ${list_tallies}
),
seats_taken AS (
    SELECT election_year, block, party_normalized, divisor
    FROM (SELECT *, unnest(generate_series(1, seats)) AS divisor FROM tallies WHERE votes > 0)
    QUALIFY seats >= row_number() OVER (
        PARTITION BY election_year, block ORDER BY votes / divisor DESC, votes DESC, party_normalized
    )
)
SELECT
    election_year, block, party_normalized, votes, reported_seats,
    count(divisor) AS due_seats, reported_seats - count(divisor) AS seat_gap
FROM tallies LEFT JOIN seats_taken USING (election_year, block, party_normalized)
GROUP BY election_year, block, party_normalized, votes, reported_seats
HAVING seat_gap <> 0
