WITH mentions AS (
    SELECT *, regexp_replace(unnest(string_split(recommended, '・')), ${padding}, '', 'g') AS written
    FROM (SELECT *, row_number() OVER () AS row_no FROM districts)
),
endorsements AS (
    SELECT DISTINCT
        row_no, election_year, coalesce(canonical, written) AS endorser, party_normalized,
        win_smd, votes
    FROM mentions LEFT JOIN party_aliases ON alias = written
    WHERE written <> ''
)
SELECT
    election_year, endorser, party_normalized,
    count(*) AS candidates,
    count(*) FILTER (win_smd) AS winners,
    100 * winners / candidates AS win_rate,
    sum(votes)::BIGINT AS total_votes
FROM endorsements
GROUP BY election_year, endorser, party_normalized
