WITH holders AS ${seat_holders}
SELECT
    district_code,
    earlier.winner AS winner_2021, earlier.holder AS party_2021,
    later.winner AS winner_2024, later.holder AS party_2024,
    CASE party_2021 = party_2024 WHEN true THEN 'held' WHEN false THEN 'flipped' ELSE 'unknown' END
        AS outcome
FROM (SELECT DISTINCT district_code FROM ${candidacies} WHERE election_year IN (2021, 2024))
LEFT JOIN (SELECT * FROM holders WHERE election_year = 2021) AS earlier USING (district_code)
LEFT JOIN (SELECT * FROM holders WHERE election_year = 2024) AS later USING (district_code)
