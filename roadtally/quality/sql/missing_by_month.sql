-- Missing readings per month.
-- job: dq_missing_by_month
-- uses: station_months
SELECT month_name, month_num, count(*) AS n_stations_reporting, count(adt) AS n_present,
       count(*) - count(adt) AS n_missing, round(1000 * n_missing / count(*)) / 10 AS pct_missing
FROM station_months
GROUP BY month_name, month_num
