SELECT
    election_year, party_normalized AS old_party, coalesce(canonical, party_original) AS new_party,
    count(*) AS rows_changed, sum(votes)::BIGINT AS votes_moved
FROM districts LEFT JOIN party_aliases ON alias = party_original
WHERE party_original IS NOT NULL AND new_party IS DISTINCT FROM old_party
GROUP BY ALL
