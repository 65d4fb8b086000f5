-- Monthly values that differ from the office's previous edition.
-- job: bulletin_edition_changes
-- uses: bulletin_values
WITH months AS (
    SELECT file_id, office, delivered_at, station_id, metric_type, slot::INT AS month_num, reading
    FROM bulletin_values
    WHERE kind = 'annual' AND station_id IS NOT NULL AND slot <= 12
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, station_id, metric_type)
), editions AS (
    SELECT file_id, office, lag(file_id) OVER (PARTITION BY office ORDER BY delivered_at, file_id) AS previous_file_id
    FROM (SELECT DISTINCT file_id, office, delivered_at FROM months)
), before AS (
    SELECT e.file_id, station_id, metric_type, month_num, reading AS old_value
    FROM editions e JOIN months m ON m.file_id = e.previous_file_id
), after AS (
    SELECT file_id, station_id, metric_type, month_num, reading AS new_value FROM months
)
SELECT file_id, station_id, metric_type, month_num, office, previous_file_id, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END AS change_type
FROM (SELECT * FROM before FULL JOIN after USING (file_id, station_id, metric_type, month_num))
JOIN editions USING (file_id)
WHERE previous_file_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
