-- Stations with at least seven of twelve months, per canton.
-- job: dq_training_sufficiency
-- uses: stations
SELECT canton, count(*) AS total_stations, count(*) FILTER (months_with_data >= 7) AS pass_threshold,
       total_stations - pass_threshold AS fail_threshold, round(1000 * pass_threshold / count(*)) / 10 AS pct_usable
FROM stations
GROUP BY canton
