-- The months of each regional station name, scaled from 0 to 100.
-- job: station_heat_matrix
-- uses: station_months
WITH means AS (
    SELECT station_name, month_num, avg(round(adt)) AS mean
    FROM station_months
    WHERE is_romandy AND station_name IS NOT NULL
    GROUP BY ALL
), scaled AS (
    SELECT station_name, [100 * (x - low) / coalesce(nullif(high - low, 0), 1) FOR x IN year] AS h
    FROM (SELECT station_name, list(mean ORDER BY month_num) AS year, min(mean) AS low, max(mean) AS high
          FROM means GROUP BY ALL)
    WHERE low IS NOT NULL
)
SELECT station_name,
       h[1] AS heat_01, h[2] AS heat_02, h[3] AS heat_03, h[4] AS heat_04, h[5] AS heat_05, h[6] AS heat_06,
       h[7] AS heat_07, h[8] AS heat_08, h[9] AS heat_09, h[10] AS heat_10, h[11] AS heat_11, h[12] AS heat_12
FROM scaled
