WITH records AS ${landed_records}, places AS ${stripped_records}
SELECT origin.record_id, prefecture, district, prefecture_code, district_code
FROM ${place_codes}
