WITH shares AS (
    SELECT
        election_year, district_code, party_normalized,
        100 * sum(votes) / sum(sum(votes)) OVER (PARTITION BY election_year, district_code) AS pct
    FROM ${candidacies}
    WHERE votes > 0
    GROUP BY election_year, district_code, party_normalized
)
SELECT
    district_code, party_normalized, earlier.pct AS share_2021, later.pct AS share_2024,
    later.pct - earlier.pct AS swing,
    avg(swing) OVER (PARTITION BY party_normalized) AS party_mean_swing
FROM shares AS earlier JOIN shares AS later USING (district_code, party_normalized)
WHERE earlier.election_year = 2021 AND later.election_year = 2024
