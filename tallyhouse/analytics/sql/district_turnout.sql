WITH contests AS (
    SELECT
        election_year, district_code,
        (sum(votes) FILTER (votes >= 0))::BIGINT AS votes_cast,
        registered_voters,
        CASE WHEN registered_voters > 0 THEN 100 * votes_cast / registered_voters END AS turnout_pct
    FROM ${candidacies} LEFT JOIN electorates USING (election_year, district_code)
    GROUP BY election_year, district_code, registered_voters
),
nation AS (
    SELECT election_year, 100 * sum(votes_cast) / sum(registered_voters) AS national_turnout_pct
    FROM contests
    WHERE turnout_pct IS NOT NULL
    GROUP BY election_year
)
SELECT * FROM contests LEFT JOIN nation USING (election_year)
