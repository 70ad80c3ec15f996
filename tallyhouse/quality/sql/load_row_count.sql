SELECT count(*) AS total FROM districts
