-- The notes as a refresh loads them. They hide the input table of the same name from the files used after them.
-- uses: note_rows
SELECT * FROM note_rows
