-- A stream that has consumed all its input holds the rows of one batch load.
SELECT * FROM ${load_districts}
