-- The rows of all editions of both bulletins.
-- job: ingest_bulletins
-- uses: parsed_lines
SELECT * EXCLUDE (line_no, office, delivered_at) FROM parsed_lines
