-- The data lines of seven fields, each stripped and read as text, decimal and whole number.
WITH lines AS (
    SELECT
        file_name,
        list_transform(${csv_fields}, lambda field: regexp_replace(field, ${padding}, '', 'g'))
            AS fields
    FROM raw_lines
    WHERE line_no <> 1
)
SELECT
    file_name,
    list_transform(fields, lambda text: CASE WHEN text NOT IN ('', 'NA', 'nan', 'None') THEN text END)
        AS texts,
    list_transform(fields, lambda text: ${decimal_number}) AS decimals,
    list_transform(fields, lambda text: ${whole_number}) AS wholes
FROM lines
WHERE len(fields) = 7
