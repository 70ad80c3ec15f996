-- The sole winner of each contest that has one of a known party.
SELECT election_year, district_code, name AS winner, party_normalized AS holder
FROM ${candidacies}
WHERE win_smd
QUALIFY count(*) OVER (PARTITION BY election_year, district_code) = 1 AND holder IS NOT NULL
