WITH careers AS (
    SELECT
        person_year, person_district_code, person_name,
        max(election_year) AS last_year,
        count(*) AS candidacies,
        count(*) FILTER (win_smd OR win_pr) AS wins,
        count(DISTINCT district_code) AS districts_contested,
        list(party_normalized ORDER BY election_year, district_code, name)
            FILTER (party_normalized IS NOT NULL) AS parties,
        list((win_smd OR win_pr) IS TRUE ORDER BY election_year, district_code, name) AS results
    FROM ${link_candidate_identities} JOIN ${candidacies} USING (election_year, district_code, name)
    GROUP BY person_year, person_district_code, person_name
)
SELECT
    * EXCLUDE (parties, results),
    coalesce(len(list_filter(parties, lambda party, i: i > 1 AND party <> parties[i - 1])), 0)
        AS party_changes,
    parties[-1] AS last_party,
    len(list_filter(results, lambda won, i: won AND NOT results[i - 1] AND i > list_position(results, true)))
        AS comebacks
FROM careers
