SELECT
    election_year, district_code, name,
    count(*) AS row_count,
    count(DISTINCT {'party': party_normalized, 'votes': votes}) AS variants,
    count(DISTINCT party_normalized) AS parties,
    min(votes) AS min_votes,
    max(votes) AS max_votes
FROM districts
WHERE election_year IS NOT NULL AND district_code IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
HAVING variants > 1
