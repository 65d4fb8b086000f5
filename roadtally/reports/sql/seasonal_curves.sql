-- The regional cantons' readings by month.
-- job: canton_monthly_profile
-- uses: station_months
SELECT canton, month_num, month_name, season, count(adt) AS station_count, round(avg(adt)) AS avg_adt,
       round(sum(adt)) AS total_adt, round(max(adt)) AS max_station_adt, round(min(adt)) AS min_station_adt
FROM station_months
WHERE is_romandy
GROUP BY ALL
HAVING station_count > 0
