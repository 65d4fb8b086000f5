-- Missing readings per canton.
-- job: dq_missing_by_canton
-- uses: station_months
SELECT canton, count(DISTINCT station_id) AS n_stations, count(*) AS n_month_records, count(adt) AS n_present,
       count(*) - count(adt) AS n_missing, round(1000 * n_missing / count(*)) / 10 AS pct_missing,
       if(pct_missing > 30, '⚠️  High missingness', '✅  Acceptable') AS data_quality_flag
FROM station_months
GROUP BY canton
