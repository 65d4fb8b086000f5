-- The mean yearly traffic of each regional canton's usable stations, grown by 0.8 %.
-- job: canton_growth_projection
-- uses: stations
SELECT canton, avg(annual_avg) AS annual_adt_2025, annual_adt_2025 * 1.008 AS adt_2026_est,
       adt_2026_est - annual_adt_2025 AS growth_abs
FROM stations
WHERE is_romandy AND list_count(m[1:9]) >= 7
GROUP BY canton
