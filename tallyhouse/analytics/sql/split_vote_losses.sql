WITH contests AS (
    SELECT
        election_year,
        list(party_normalized ORDER BY votes DESC, name)[:3] AS parties,
        list(votes ORDER BY votes DESC, name) AS counts
    FROM ${candidacies}
    WHERE votes > 0
    GROUP BY election_year, district_code
)
SELECT
    election_year, list_min(parties[2:]) AS party_a, list_max(parties[2:]) AS party_b,
    parties[1] AS winning_party, count(*) AS seats_lost,
    sum(counts[2] + counts[3] - counts[1])::BIGINT AS joint_lead
FROM contests
WHERE list_unique(parties) = 3 AND counts[2] + counts[3] > counts[1]
GROUP BY ALL
