WITH elected AS (
    SELECT
        election_year, age, (floor(age / 10) * 10)::BIGINT AS age_band,
        count(*) OVER election AS year_winners, avg(age) OVER election AS year_mean_age
    FROM districts
    WHERE win_smd OR win_pr
    WINDOW election AS (PARTITION BY election_year)
)
SELECT
    election_year, age_band, count(*) AS winners, 100 * count(*) / year_winners AS share_pct,
    avg(age) AS band_mean_age, year_mean_age
FROM elected
GROUP BY election_year, age_band, year_winners, year_mean_age
