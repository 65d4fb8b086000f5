-- How the totals of the two bulletins differ.
-- job: class_table_reconciliation
-- uses: main_rows, class_rows
WITH compared AS (
    SELECT station_id, metric_type, a.m AS x, b.m AS y, CASE WHEN len(x) = len(y) THEN range(1, 13) END AS months
    FROM main_rows a FULL JOIN class_rows b USING (station_id, metric_type)
    WHERE metric_type IN ('ADT', 'AWT')
)
SELECT station_id, metric_type,
       CASE WHEN y IS NULL THEN 'main only' WHEN x IS NULL THEN 'classes only'
            WHEN x IS NOT DISTINCT FROM y THEN 'equal' ELSE 'different' END AS status,
       len([i FOR i IN months IF x[i] <> y[i]])::INT AS months_differing,
       len([i FOR i IN months IF (x[i] IS NULL) <> (y[i] IS NULL)])::INT AS months_one_sided,
       list_max([abs(x[i] - y[i]) FOR i IN months]) AS max_abs_diff
FROM compared
