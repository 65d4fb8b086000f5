-- Midweek and weekend traffic by canton, road class and season.
-- job: weekday_weekend_profile
-- uses: main_rows, station_months
WITH days AS (
    SELECT s.canton, road_category, season, a.m[month_num] AS mid, b.m[month_num] AS sat, c.m[month_num] AS sun
    FROM station_months s
    JOIN main_rows a USING (station_id) JOIN main_rows b USING (station_id) JOIN main_rows c USING (station_id)
    WHERE a.metric_type = 'ADT Tu-Th' AND b.metric_type = 'ADT Sa' AND c.metric_type = 'ADT Su'
)
SELECT canton, road_category, season, count(*) AS n_station_months, avg(mid) AS avg_tue_thu, avg(sat) AS avg_saturday,
       avg(sun) AS avg_sunday, avg(mid) / nullif(avg(sun), 0) AS tue_thu_vs_sunday_ratio,
       count(*) FILTER (10 * mid > 13 * sun) AS n_commuter_months
FROM days
WHERE mid + sat + sun IS NOT NULL
GROUP BY ALL
