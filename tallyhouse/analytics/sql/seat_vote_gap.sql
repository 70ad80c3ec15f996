WITH runners AS ${candidacies},
in_areas AS (
    SELECT *, 'prefecture' AS area_level FROM runners WHERE prefecture_code IS NOT NULL
    UNION ALL
    SELECT * REPLACE (NULL AS prefecture_code), 'nation' FROM runners
),
parties AS (
    SELECT
        election_year, area_level, prefecture_code, party_normalized,
        count(*) FILTER (win_smd) AS seats,
        coalesce(sum(votes) FILTER (votes > 0), 0)::BIGINT AS total_votes,
        coalesce(sum(votes) FILTER (votes > 0 AND win_smd IS NOT TRUE), 0)::BIGINT AS losing_votes
    FROM in_areas
    GROUP BY ALL
)
SELECT
    *,
    100 * seats / nullif(sum(seats) OVER area, 0) AS seat_share_pct,
    100 * total_votes / nullif(sum(total_votes) OVER area, 0) AS vote_share_pct,
    seat_share_pct - vote_share_pct AS seat_bonus
FROM parties
WINDOW area AS (PARTITION BY election_year, area_level, prefecture_code)
