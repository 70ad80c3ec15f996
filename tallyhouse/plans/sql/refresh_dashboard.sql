WITH records AS ${district_records},
after_load AS MATERIALIZED (
    SELECT * FROM districts
    UNION ALL
    SELECT * EXCLUDE (origin) FROM ${conformed_records}
),
districts AS (SELECT * FROM after_load)
SELECT
    'ranking' AS panel, election_year, NULL::VARCHAR AS place, party_normalized,
    total_winners AS seats, total_votes AS votes
FROM ${party_ranking}
UNION ALL
SELECT 'trend', election_year, NULL, party_normalized, total_winners, total_votes FROM ${party_performance}
UNION ALL
SELECT 'drilldown', election_year, prefecture, party_normalized, winners, total_votes FROM ${prefecture_drilldown}
UNION ALL
SELECT 'map', election_year, prefecture_code, party_normalized, winners, total_votes FROM ${leading_party_by_prefecture}
UNION ALL
SELECT 'contests', election_year, district_code, first_place_party, NULL, vote_margin FROM ${closest_contests}
