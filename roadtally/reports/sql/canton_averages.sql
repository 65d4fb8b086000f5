-- The regional cantons by mean reading.
-- job: canton_average_table
-- uses: station_months
SELECT canton, count(DISTINCT station_id) AS station_count, round(avg(adt)) AS avg_annual_adt,
       row_number() OVER (ORDER BY avg(adt) DESC NULLS LAST, canton)::INT AS list_position
FROM station_months
WHERE is_romandy
GROUP BY canton
