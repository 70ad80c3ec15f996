WITH records AS (
    SELECT *
    FROM ${district_records}
    WHERE starts_with(origin.file_name, 'raw/election_2024_districts_')
),
fresh AS (
    SELECT DISTINCT election_year, district_code, name, party_normalized, votes
    FROM ${conformed_records}
    WHERE election_year = 2024
),
every_row AS (
    SELECT
        election_year, votes, true AS was_stored,
        election_year IS DISTINCT FROM 2024 OR NOT EXISTS (SELECT 1 FROM fresh) AS is_stored
    FROM districts
    UNION ALL
    SELECT election_year, votes, false, true FROM fresh
)
SELECT
    election_year,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (is_stored) AS rows_after,
    (sum(votes) FILTER (was_stored))::BIGINT AS votes_before,
    (sum(votes) FILTER (is_stored))::BIGINT AS votes_after
FROM every_row
GROUP BY ALL
