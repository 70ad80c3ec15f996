WITH entries AS (
    SELECT
        election_year, block, coalesce(canonical, party) AS list_party,
        regexp_replace(name, ${white_space}, '', 'g') AS plain_name, win_pr IS TRUE AS won_on_list
    FROM pr_candidates LEFT JOIN party_aliases ON alias = party
),
runners AS (
    SELECT
        *, coalesce(canonical, party_normalized) AS list_party,
        regexp_replace(name, ${white_space}, '', 'g') AS plain_name
    FROM ${candidacies}
    JOIN electorates USING (election_year, district_code)
    LEFT JOIN party_aliases ON alias = party_normalized
    WHERE party_normalized IS NOT NULL AND block IS NOT NULL
)
SELECT
    election_year, district_code, name, block, party_normalized,
    CASE
        WHEN duplicate AND count(won_on_list) = 0 THEN 'not_listed'
        WHEN duplicate IS NOT TRUE AND count(won_on_list) > 0 THEN 'not_flagged'
        WHEN (win_pr IS TRUE) <> bool_or(won_on_list) THEN 'win_mismatch'
    END AS problem,
    count(won_on_list) AS list_rows
FROM runners LEFT JOIN entries USING (election_year, block, list_party, plain_name)
GROUP BY election_year, district_code, name, block, party_normalized, duplicate, win_pr
HAVING problem IS NOT NULL
