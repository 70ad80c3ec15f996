WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (ORDER BY election_year, district_code, name) AS id
    FROM ${candidacies}
),
spellings AS (
    SELECT
        id, election_year, election_year - age AS born, nullif(prefecture_code, '') AS area,
        unnest(['name', 'yomi']) AS kind,
        nullif(regexp_replace(unnest([name, yomi]), ${white_space}, '', 'g'), '') AS spelling
    FROM runs
),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM spellings AS a JOIN spellings AS b USING (area, kind, spelling)
    WHERE a.election_year <> b.election_year AND abs(a.born - b.born) <= 1
),
reachable (id, reached) AS (
    SELECT id, id FROM runs
    UNION
    SELECT id, other FROM reachable JOIN links ON one = reached
),
persons AS (SELECT id, min(reached) AS first_id, count(*) AS candidacies FROM reachable GROUP BY id)
SELECT
    run.election_year, run.district_code, run.name,
    debut.election_year AS person_year, debut.district_code AS person_district_code,
    debut.name AS person_name, candidacies
FROM runs AS run JOIN persons USING (id) JOIN runs AS debut ON debut.id = first_id
