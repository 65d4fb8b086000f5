-- Figures for every combination of the dashboard filters.
-- job: dashboard_rollup
-- uses: monthly_facts
SELECT metric_type, grouping(canton, road_category, season)::INT AS grouping_level, canton, road_category, season,
       count(DISTINCT station_id) AS n_stations, count(adt_value) AS n_present,
       count(*) - count(adt_value) AS n_missing,
       avg(adt_value) AS avg_adt, max(adt_value) AS max_adt
FROM monthly_facts
GROUP BY metric_type, CUBE (canton, road_category, season)
