WITH contests AS (
    SELECT election_year, district_code, list(districts ORDER BY
        votes DESC NULLS LAST, name NULLS FIRST, party_normalized NULLS FIRST,
        prefecture NULLS FIRST, district NULLS FIRST
    ) AS places
    FROM districts
    GROUP BY election_year, district_code
)
SELECT
    election_year, one.prefecture, one.district, district_code,
    one.name AS first_place_name, one.party_normalized AS first_place_party,
    one.votes AS first_place_votes,
    two.name AS second_place_name, two.party_normalized AS second_place_party,
    two.votes AS second_place_votes,
    one.votes - two.votes AS vote_margin,
    round(10000 * vote_margin / nullif(one.votes + two.votes, 0)) / 100 AS margin_pct
FROM (SELECT election_year, district_code, places[1] AS one, places[2] AS two FROM contests)
WHERE one.name <> two.name AND vote_margin IS NOT NULL
    AND one.prefecture IS NOT DISTINCT FROM two.prefecture
    AND one.district IS NOT DISTINCT FROM two.district
ORDER BY election_year DESC NULLS LAST, vote_margin, district_code NULLS FIRST
LIMIT 50
