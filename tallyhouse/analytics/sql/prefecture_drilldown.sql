SELECT *
FROM ${prefecture_summary}
WHERE election_year = 2024
    AND prefecture_code IN (SELECT prefecture_code FROM prefecture_codes WHERE prefecture_name = '東京都')
