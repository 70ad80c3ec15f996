WITH records AS ${landed_records}
SELECT origin.record_id, party AS party_original, coalesce(canonical, party) AS party_normalized
FROM ${stripped_records} LEFT JOIN party_aliases ON alias = party
