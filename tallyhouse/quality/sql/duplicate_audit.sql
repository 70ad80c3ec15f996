WITH results AS (
    SELECT election_year, district_code, name, party_normalized, votes, count(*) AS duplicate_count
    FROM districts
    GROUP BY ALL
)
SELECT *
FROM results
WHERE duplicate_count > 1
ORDER BY
    duplicate_count DESC, election_year DESC NULLS LAST, district_code NULLS FIRST,
    name NULLS FIRST, party_normalized NULLS FIRST, votes NULLS FIRST
LIMIT 20
