-- DuckDB measures edits in bytes, so each character is first renamed to one byte: its position in
-- the known name. That keeps every comparison between the two texts as it was.
WITH known AS (SELECT unnest([alias, canonical]) AS party, canonical FROM party_aliases),
unknown AS (
    SELECT party, count(*) AS records
    FROM (SELECT regexp_replace(party, ${padding}, '', 'g') AS party FROM raw_candidates)
    WHERE party NOT IN ('', 'NA', 'nan', 'None') AND party NOT IN (SELECT party FROM known)
    GROUP BY party
),
spelled AS (
    SELECT party, list_transform(
        regexp_extract_all(regexp_replace(party, ${white_space}, '', 'g'), '.'),
        lambda c: unicode(c) - CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN 65248 ELSE 0 END
    ) AS points
    FROM (SELECT party FROM known UNION SELECT party FROM unknown)
),
near AS (
    SELECT a.party, canonical, levenshtein(
        array_to_string([chr(32 + coalesce(list_position(b.points, p), 0)) FOR p IN a.points], ''),
        array_to_string([chr(32 + list_position(b.points, p)) FOR p IN b.points], '')
    ) AS edits
    FROM spelled AS a, known JOIN spelled AS b USING (party)
    WHERE edits * 3 <= greatest(len(a.points), len(b.points))
)
SELECT party, records, first(canonical ORDER BY edits, canonical) AS suggestion, min(edits) AS distance
FROM unknown LEFT JOIN near USING (party)
GROUP BY party, records
