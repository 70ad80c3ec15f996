WITH parties AS (
    SELECT
        party_normalized,
        count(*) FILTER (election_year = 2021) AS candidates_2021,
        count(*) FILTER (election_year = 2021 AND win_smd) AS winners_2021,
        coalesce(sum(votes) FILTER (election_year = 2021), 0)::BIGINT AS votes_2021,
        count(*) FILTER (election_year = 2024) AS candidates_2024,
        count(*) FILTER (election_year = 2024 AND win_smd) AS winners_2024,
        coalesce(sum(votes) FILTER (election_year = 2024), 0)::BIGINT AS votes_2024
    FROM districts
    WHERE election_year IN (2021, 2024)
    GROUP BY party_normalized, CASE WHEN party_normalized IS NULL THEN election_year END
)
SELECT
    *,
    winners_2024 - winners_2021 AS seat_change,
    votes_2024 - votes_2021 AS vote_change,
    round(10000 * seat_change / nullif(winners_2021, 0)) / 100 AS seat_change_pct,
    round(10000 * vote_change / nullif(votes_2021, 0)) / 100 AS vote_change_pct
FROM parties
