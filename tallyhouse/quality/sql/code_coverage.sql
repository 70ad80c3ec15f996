SELECT prefecture, prefecture_code, district_code, count(*) AS count
FROM districts
WHERE prefecture_code IS NOT NULL
GROUP BY ALL
ORDER BY ALL NULLS FIRST
LIMIT 10
