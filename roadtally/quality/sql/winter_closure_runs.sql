-- Three or more missing months in a row from November to March. Any such run includes January.
-- job: dq_winter_closure_runs
-- uses: stations, station_dimension
WITH runs AS (
    SELECT station_id, m,
           CASE WHEN m[12] IS NOT NULL THEN 0 WHEN m[11] IS NOT NULL THEN 1 ELSE 2 END AS before_january,
           CASE WHEN m[2] IS NOT NULL THEN 0 WHEN m[3] IS NOT NULL THEN 1 ELSE 2 END AS after_january
    FROM stations
    WHERE m[1] IS NULL
)
SELECT station_id, canton, [1, 12, 11][before_january + 1] AS first_month_num,
       before_january + 1 + after_january AS run_months, list_count(m[4:10])::INT AS open_season_months,
       has_winter_closing
FROM runs JOIN station_dimension USING (station_id)
WHERE run_months >= 3
