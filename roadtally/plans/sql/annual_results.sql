-- The main bulletin as a refresh loads it. It hides the input table of the same name from the files used after it.
-- uses: newest_bulletin_rows
SELECT * FROM newest_bulletin_rows WHERE kind = 'annual'
