WITH parties AS (
    SELECT
        election_year, prefecture_code, party_normalized,
        count(*) FILTER (win_smd) AS winners, coalesce(sum(votes), 0)::BIGINT AS total_votes
    FROM districts
    WHERE election_year IS NOT NULL AND prefecture_code IS NOT NULL AND party_normalized IS NOT NULL
    GROUP BY ALL
)
SELECT
    election_year, prefecture_code, prefecture_name, party_normalized, winners, total_votes,
    winners - lead(winners) OVER strongest_first AS seat_lead
FROM parties LEFT JOIN prefecture_codes USING (prefecture_code)
WINDOW strongest_first AS (
    PARTITION BY election_year, prefecture_code
    ORDER BY winners DESC, total_votes DESC, party_normalized
)
QUALIFY row_number() OVER strongest_first = 1
