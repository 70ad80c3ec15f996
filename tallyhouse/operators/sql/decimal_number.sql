-- The column "text" as a double, or null if it is no number.
CASE WHEN regexp_full_match(
    translate(text, '０１２３４５６７８９,', '0123456789'),
    '(?i)[+-]?((\d+(_\d+)*\.?|(\d+(_\d+)*)?\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?|inf|infinity)'
) THEN
    coalesce(try_cast(translate(text, '０１２３４５６７８９,_', '0123456789') AS DOUBLE), 'inf'::DOUBLE)
END
