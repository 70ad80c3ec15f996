-- One row per year, district code and name, with the greatest stored value of each other column.
SELECT
    election_year, district_code, name,
    max(COLUMNS(* EXCLUDE (election_year, district_code, name)))
FROM districts
WHERE election_year IS NOT NULL AND district_code IS NOT NULL AND name IS NOT NULL
GROUP BY election_year, district_code, name
