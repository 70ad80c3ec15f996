-- The relation "places" with the codes of its stripped prefecture and district.
WITH numbered AS (
    SELECT
        *,
        translate(regexp_extract(district, '([0-9０-９]+)区', 1), '０１２３４５６７８９', '0123456789')
            AS digits
    FROM places
)
SELECT
    numbered.* EXCLUDE (digits),
    prefecture_code,
    prefecture_code || '-' || CASE length(digits) WHEN 0 THEN NULL WHEN 1 THEN '0' ELSE '' END
        || digits AS district_code
FROM numbered LEFT JOIN prefecture_codes ON prefecture_name = prefecture || CASE
    WHEN prefecture = '東京' THEN '都'
    WHEN prefecture IN ('大阪', '京都') THEN '府'
    WHEN regexp_matches(prefecture, '[都道府県]$') THEN ''
    ELSE '県'
END
