WITH per_run AS (
    SELECT *, {'votes': votes, 'win_smd': win_smd, 'win_pr': win_pr} AS reported
    FROM ${conform_candidates}
    WHERE election_year IS NOT NULL AND district_code IS NOT NULL AND name IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY election_year, district_code, name, landed_at)
),
openings AS (
    SELECT *
    FROM per_run
    QUALIFY reported IS DISTINCT FROM lag(reported) OVER (
        PARTITION BY election_year, district_code, name ORDER BY landed_at
    )
)
SELECT
    election_year, district_code, name,
    row_number() OVER in_time AS version,
    votes, win_smd, win_pr,
    landed_at AS valid_from,
    lead(landed_at) OVER in_time AS valid_to,
    votes - lag(votes) OVER in_time AS vote_change
FROM openings
WINDOW in_time AS (PARTITION BY election_year, district_code, name ORDER BY landed_at)
