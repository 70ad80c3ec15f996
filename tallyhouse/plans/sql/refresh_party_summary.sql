WITH after_load AS (
    SELECT * FROM districts
    UNION ALL BY NAME
    SELECT * EXCLUDE (record_id, landed_at) FROM ${conform_candidates}
)
SELECT * FROM (WITH districts AS (SELECT * FROM after_load) SELECT * FROM ${party_summary})
