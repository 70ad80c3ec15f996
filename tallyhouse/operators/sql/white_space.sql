-- A pattern for a run of Unicode white space.
'[\p{Z}\x09-\x0D\x1C-\x1F\x85]+'
