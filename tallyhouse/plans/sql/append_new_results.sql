SELECT * EXCLUDE (record_id, landed_at)
FROM ${conform_candidates} AS record
WHERE NOT EXISTS (
    SELECT 1
    FROM districts AS fact
    WHERE fact.election_year IS NOT DISTINCT FROM record.election_year
        AND fact.district_code IS NOT DISTINCT FROM record.district_code
        AND fact.name IS NOT DISTINCT FROM record.name
        AND fact.party_normalized IS NOT DISTINCT FROM record.party_normalized
        AND fact.votes IS NOT DISTINCT FROM record.votes
)
QUALIFY record_id = min(record_id) OVER (
    PARTITION BY election_year, district_code, name, party_normalized, votes
)
