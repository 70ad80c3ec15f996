WITH areas AS (
    SELECT
        election_year, prefecture_code,
        count(DISTINCT district_code) AS total_districts, sum(votes) AS area_votes
    FROM districts
    GROUP BY election_year, prefecture, prefecture_code
)
SELECT
    party.* EXCLUDE (avg_vote_share, districts_contested), total_districts,
    round(10000 * winners / nullif(total_districts, 0)) / 100 AS seat_share_pct,
    round(10000 * total_votes / nullif(area_votes, 0)) / 100 AS vote_share_pct
FROM ${prefecture_summary} AS party JOIN areas USING (election_year, prefecture_code)
WHERE winners > 0
