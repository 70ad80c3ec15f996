-- The landed district lines of the right width as records, with their place in "origin".
WITH lines AS ${district_lines}
SELECT * FROM ${bound_fields}
