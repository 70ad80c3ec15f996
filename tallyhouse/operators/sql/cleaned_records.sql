-- The relation "records" stripped and with typed numbers; "infinite" marks the rejected ones.
WITH numbers AS (
    SELECT
        *,
        list_transform([votes, age, previous, vshare], lambda text: ${decimal_number}) AS decimals,
        list_transform([dist_no, election_year], lambda text: ${whole_number}) AS wholes
    FROM ${stripped_records}
)
SELECT
    * EXCLUDE (decimals, wholes) REPLACE (
        try_cast(trunc(decimals[1]) AS BIGINT) AS votes,
        try_cast(trunc(decimals[2]) AS BIGINT) AS age,
        try_cast(trunc(decimals[3]) AS BIGINT) AS previous,
        CASE WHEN isfinite(decimals[4]) THEN decimals[4] END AS vshare,
        wholes[1] AS dist_no,
        wholes[2] AS election_year
    ),
    (isinf(decimals[1]) OR isinf(decimals[2]) OR isinf(decimals[3])) IS TRUE AS infinite
FROM numbers
