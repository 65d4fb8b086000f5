-- The region's stations per canton and road class.
-- job: dq_region_inventory
-- uses: stations
SELECT canton, count(*) AS n_stations,
       count(*) FILTER (road LIKE 'A%') AS motorway_stations,
       count(*) FILTER (road LIKE 'H%') AS national_road_stations,
       round(avg(annual_avg)) AS avg_annual_adt, max(annual_avg) AS max_annual_adt, min(annual_avg) AS min_annual_adt
FROM stations
WHERE is_romandy
GROUP BY canton
