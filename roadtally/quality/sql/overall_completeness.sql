-- Size and completeness of the readings.
-- job: dq_overall_completeness
-- uses: station_months
SELECT count(DISTINCT station_id) AS total_stations, count(DISTINCT canton) AS total_cantons,
       count(*) AS total_rows_in_staging, count(adt) AS rows_with_adt, count(*) - count(adt) AS rows_without_adt,
       round(1000 * count(adt) / nullif(count(*), 0)) / 10 AS pct_complete
FROM station_months
