-- Lines with a bad station number, and printed values that are not numbers.
-- job: bulletin_quarantine
-- uses: bulletin_values
SELECT file_id, line_no, 'station_id' AS column_name, 'bad_station_number' AS reason, number AS cell_text
FROM bulletin_values
WHERE station_id IS NULL AND slot = 1
UNION ALL
SELECT file_id, line_no, if(slot = 13, 'annual_avg', printf('adt_%02d', slot)), 'bad_value', cell_text
FROM bulletin_values
WHERE station_id IS NOT NULL AND reading IS NULL AND cell_text NOT IN ('', '-')
