WITH runners AS (SELECT * FROM ${candidacies} WHERE votes IS NOT NULL)
SELECT
    election_year, a.party_normalized AS party_a, b.party_normalized AS party_b,
    count(*) AS meetings,
    count(*) FILTER (a.votes > b.votes) AS a_ahead,
    count(*) FILTER (a.votes < b.votes) AS b_ahead,
    count(*) FILTER (a.votes = b.votes) AS ties,
    sum(a.votes - b.votes)::BIGINT AS net_votes
FROM runners AS a JOIN runners AS b USING (election_year, district_code)
WHERE a.party_normalized < b.party_normalized
GROUP BY ALL
