-- Roads ranked by their share of heavy goods vehicles.
-- job: freight_corridors
-- uses: class_rows
WITH months AS (
    SELECT *, avg(hgv) OVER (PARTITION BY station_id) AS station_hgv
    FROM (SELECT station_id, a.road, unnest(a.m) AS adt, unnest(h.m) AS hgv
          FROM class_rows a JOIN class_rows h USING (station_id)
          WHERE a.metric_type = 'ADT' AND h.metric_type = 'ADT HGV')
    WHERE road IS NOT NULL AND adt > 0 AND hgv IS NOT NULL
)
SELECT road, count(DISTINCT station_id) AS n_stations, count(*) AS n_station_months,
       round(10000 * sum(hgv) / sum(adt)) / 100 AS hgv_pct, rank() OVER (ORDER BY hgv_pct DESC) AS freight_rank,
       first(station_id ORDER BY station_hgv DESC, station_id) AS top_station_id
FROM months
GROUP BY road
