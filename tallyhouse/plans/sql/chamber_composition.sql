WITH runners AS (
    SELECT
        election_year, block, coalesce(canonical, party_normalized) AS party,
        regexp_replace(name, ${white_space}, '', 'g') AS person, win_smd
    FROM ${candidacies}
    LEFT JOIN electorates USING (election_year, district_code)
    LEFT JOIN party_aliases ON alias = party_normalized
),
list_winners AS (
    SELECT DISTINCT
        election_year, block, coalesce(canonical, party) AS party,
        regexp_replace(name, ${white_space}, '', 'g') AS person
    FROM pr_candidates LEFT JOIN party_aliases ON alias = party
    WHERE win_pr AND election_year IS NOT NULL
),
members AS (
    SELECT election_year, party, 'district' AS route FROM runners WHERE win_smd
    UNION ALL
    SELECT election_year, party, 'revived'
    FROM list_winners
    SEMI JOIN runners USING (election_year, block, party, person)
    ANTI JOIN (SELECT * FROM runners WHERE win_smd) USING (election_year, block, party, person)
    UNION ALL
    SELECT election_year, party, 'list_only'
    FROM list_winners ANTI JOIN runners USING (election_year, block, party, person)
)
SELECT
    election_year, party AS party_normalized,
    count(*) FILTER (route = 'district') AS district_seats,
    count(*) FILTER (route = 'revived') AS revived_seats,
    count(*) FILTER (route = 'list_only') AS list_only_seats,
    count(*) AS total_seats,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY election_year) AS seat_share_pct,
    seat_share_pct > 50 AS majority
FROM members
GROUP BY election_year, party
