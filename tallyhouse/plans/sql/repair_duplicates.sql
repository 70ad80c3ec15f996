SELECT *
FROM districts
QUALIFY row_number() OVER (
    PARTITION BY election_year, district_code, name, party_normalized, votes
    ORDER BY
        prefecture NULLS FIRST, prefecture_code NULLS FIRST, district NULLS FIRST,
        dist_no NULLS FIRST, yomi NULLS FIRST, lastname NULLS FIRST, firstname NULLS FIRST,
        last_kana NULLS FIRST, first_kana NULLS FIRST, age NULLS FIRST, party NULLS FIRST,
        party_original NULLS FIRST, recommended NULLS FIRST, status NULLS FIRST,
        previous NULLS FIRST, duplicate NULLS FIRST, win_smd NULLS FIRST, win_pr NULLS FIRST,
        vshare NULLS FIRST, data_type NULLS FIRST
) = 1
