WITH contests AS (
    SELECT election_year, district_code, count(*) AS stored
    FROM districts
    WHERE election_year IS NOT NULL AND district_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    election_year, district_code, block, registered_voters, area_type, coalesce(stored, 0) AS result_rows,
    CASE
        WHEN electorates.district_code IS NULL THEN 'no_entry'
        WHEN stored IS NULL THEN 'no_contest'
        WHEN coalesce(registered_voters, 0) <= 0 THEN 'no_voters'
        ELSE 'matched'
    END AS status
FROM electorates FULL JOIN contests USING (election_year, district_code)
