SELECT
    election_year, prefecture,
    CASE
        WHEN prefecture IS NULL AND prefecture_code IS NULL THEN 'no_prefecture'
        WHEN prefecture_code IS NULL THEN 'unknown_prefecture'
        WHEN district IS NULL THEN 'no_district'
        ELSE 'no_district_number'
    END AS cause,
    count(*) AS row_count,
    count(DISTINCT district) AS district_labels,
    min(district) AS example_district,
    sum(votes)::BIGINT AS total_votes
FROM districts
WHERE prefecture_code IS NULL OR district_code IS NULL
GROUP BY ALL
