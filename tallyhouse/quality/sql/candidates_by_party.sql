SELECT election_year, party_normalized, count(*) AS count
FROM districts
GROUP BY ALL
ORDER BY election_year DESC NULLS LAST, count DESC, party_normalized NULLS FIRST
LIMIT 20
