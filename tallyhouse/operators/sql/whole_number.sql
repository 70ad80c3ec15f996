-- The column "text" as a bigint, or null if it is no plain whole number.
CASE WHEN regexp_full_match(text, '[+-]?[0-9０-９]+(_[0-9０-９]+)*') THEN
    try_cast(translate(text, '０１２３４５６７８９_', '0123456789') AS BIGINT)
END
