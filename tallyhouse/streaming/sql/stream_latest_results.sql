SELECT *
FROM ${conform_candidates}
WHERE election_year IS NOT NULL AND district_code IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY election_year, district_code, name ORDER BY landed_at DESC, record_id DESC
) = 1
