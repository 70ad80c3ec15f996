WITH described AS (
    SELECT election_year, {
        'text': COLUMNS(* EXCLUDE (election_year))::VARCHAR,
        'type': typeof(COLUMNS(* EXCLUDE (election_year)))
    }
    FROM (SELECT * REPLACE (CASE WHEN vshare = 0 THEN 0 ELSE vshare END AS vshare) FROM districts)
),
cells AS (
    UNPIVOT described ON COLUMNS(* EXCLUDE (election_year)) INTO NAME column_name VALUE cell
)
SELECT
    election_year, column_name,
    count(*) AS row_count,
    count(*) - count(cell.text) AS null_count,
    count(DISTINCT cell.text) AS distinct_count,
    min(try_cast(cell.text AS DOUBLE)) FILTER (cell.type IN ('BIGINT', 'DOUBLE')) AS min_value,
    max(try_cast(cell.text AS DOUBLE)) FILTER (cell.type IN ('BIGINT', 'DOUBLE')) AS max_value,
    max(length(cell.text)) FILTER (cell.type = 'VARCHAR') AS max_length
FROM cells
GROUP BY ALL
