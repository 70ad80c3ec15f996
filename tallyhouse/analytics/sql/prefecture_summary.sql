SELECT
    election_year, prefecture, prefecture_code, party_normalized,
    count(*) AS candidates,
    count(*) FILTER (win_smd) AS winners,
    sum(votes)::BIGINT AS total_votes,
    ${mean_share} AS avg_vote_share,
    count(DISTINCT district_code) AS districts_contested
FROM districts
GROUP BY ALL
