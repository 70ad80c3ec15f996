-- The accepted rows of the relation "records" in the layout of the fact table.
WITH places AS (
    SELECT record.*, party AS party_original, coalesce(canonical, party) AS party_normalized
    FROM ${cleaned_records} AS record LEFT JOIN party_aliases ON alias = party
    WHERE NOT infinite
),
nulled AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'nan', 'None') THEN COLUMNS(*) END
    FROM ${place_codes}
)
SELECT
    origin, prefecture, prefecture_code, district, district_code, dist_no, name, yomi, lastname,
    firstname, last_kana, first_kana, age, party, party_normalized, party_original, recommended,
    status, previous,
    ${flag_values}[duplicate] AS duplicate,
    ${flag_values}[win_smd] AS win_smd,
    ${flag_values}[win_pr] AS win_pr,
    votes, vshare, data_type, election_year
FROM nulled
