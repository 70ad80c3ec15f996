WITH contests AS (
    SELECT
        election_year, district_code, count(*) AS candidates, max(landed_at) AS updated_at,
        list({'name': name, 'party': party_normalized, 'votes': votes} ORDER BY votes DESC, name)
            AS places
    FROM ${stream_latest_results}
    WHERE votes IS NOT NULL
    GROUP BY ALL
)
SELECT
    election_year, district_code, candidates,
    places[1].name AS first_place_name,
    places[1].party AS first_place_party,
    places[1].votes AS first_place_votes,
    places[2].name AS second_place_name,
    places[2].party AS second_place_party,
    places[2].votes AS second_place_votes,
    places[1].votes - places[2].votes AS vote_margin,
    updated_at
FROM contests
