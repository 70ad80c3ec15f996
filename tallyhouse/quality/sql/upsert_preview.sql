WITH sides AS (
    SELECT true AS is_stored, * FROM districts
    UNION ALL BY NAME
    SELECT false AS is_stored, * EXCLUDE (record_id, landed_at) FROM ${stream_latest_results}
),
texts AS (
    SELECT is_stored, election_year, (vshare + 0.0)::VARCHAR AS vshare,
        COLUMNS(* EXCLUDE (is_stored, election_year, vshare))::VARCHAR
    FROM sides
),
cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (is_stored, election_year, district_code, name)))
    )
)
SELECT
    election_year, column_name,
    count(*) AS rows_replaced,
    count(*) FILTER (was.value <> becomes.value) AS changed,
    count(*) FILTER (was.value IS NULL AND becomes.value IS NOT NULL) AS filled,
    count(*) FILTER (was.value IS NOT NULL AND becomes.value IS NULL) AS cleared
FROM cells AS was JOIN cells AS becomes USING (election_year, district_code, name, column_name)
WHERE was.is_stored AND NOT becomes.is_stored
GROUP BY ALL
