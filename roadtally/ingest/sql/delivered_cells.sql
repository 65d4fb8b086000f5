-- Every delivered line split into unquoted cells. A Latin-1 byte is the code point of its character.
WITH decoded AS (
    SELECT file_id, line_no, kind, office, delivered_at,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], '') AS line
    FROM bulletin_lines JOIN bulletin_files USING (file_id)
)
SELECT * EXCLUDE (line),
       [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(coalesce(line, '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells,
       ' ' || chr(9) || chr(11) || chr(12) || chr(133) || chr(160) AS blanks
FROM decoded
