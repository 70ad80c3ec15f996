WITH places AS (
    SELECT
        election_year, votes, dist_no, district, district_code AS old_code, prefecture_code AS stored_area,
        nullif(regexp_extract(district, '^([^0-9０-９]+)[0-9０-９]+区', 1), '') AS prefecture
    FROM districts
),
completed AS (
    SELECT
        *,
        nullif(regexp_extract(district, '([0-9０-９]+)区', 1), '') AS labelled_number,
        coalesce(stored_area, prefecture_code) || '-'
            || coalesce(labelled_number, if(dist_no > 0, dist_no::VARCHAR, NULL)) AS rebuilt,
        translate(coalesce(old_code, rebuilt), '０１２３４５６７８９', '0123456789') AS code,
        regexp_extract(code, '-([0-9]+)$', 1) AS digits,
        ltrim(digits, '0') AS bare
    FROM ${place_codes}
)
SELECT
    election_year, old_code,
    if(digits = '', code, left(code, -length(digits)) || lpad(bare, greatest(length(bare), 2)::INT, '0'))
        AS new_code,
    count(*) AS rows_changed, sum(votes)::BIGINT AS votes_moved
FROM completed
WHERE new_code IS DISTINCT FROM old_code
GROUP BY ALL
