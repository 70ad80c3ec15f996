WITH RECURSIVE elections AS (
    SELECT election_year, lead(election_year) OVER (ORDER BY election_year) AS next_year
    FROM (SELECT DISTINCT election_year FROM ${candidacies})
),
holders AS (SELECT * FROM ${seat_holders} JOIN elections USING (election_year)),
runs AS (
    SELECT
        district_code, election_year AS first_year, election_year AS last_year, holder,
        1::BIGINT AS elections, next_year
    FROM holders
    UNION ALL
    SELECT district_code, first_year, election_year, holder, elections + 1, holders.next_year
    FROM runs JOIN holders USING (district_code, holder)
    WHERE holders.election_year = runs.next_year
)
SELECT
    district_code, first_year, last_year, holder AS party_normalized, elections,
    next_year IS NULL AS ongoing
FROM runs
QUALIFY elections >= 2
    AND elections = max(elections) OVER (PARTITION BY district_code, first_year)
    AND elections = max(elections) OVER (PARTITION BY district_code, last_year)
