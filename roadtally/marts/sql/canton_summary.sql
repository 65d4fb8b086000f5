-- One row for each regional canton with readings.
-- job: region_summary
-- uses: station_months, feature_matrix
WITH labels (canton, canton_name, capital) AS (
    VALUES ('VD', 'Vaud', 'Lausanne'), ('GE', 'Geneva', 'Geneva'), ('NE', 'Neuchâtel', 'Neuchâtel'),
           ('FR', 'Fribourg', 'Fribourg'), ('JU', 'Jura', 'Delémont'), ('VS', 'Valais', 'Sion')
), freight AS (
    SELECT canton, round(avg(round(100 * hgv_pct_jul))) / 100 AS mean_share, max(hgv_pct_jul) AS max_share
    FROM feature_matrix
    GROUP BY ALL
)
SELECT canton, canton_name, capital, if(canton IN ('FR', 'VS'), 'Bilingual FR/DE', 'French') AS language,
       count(DISTINCT station_id) AS total_stations,
       count(DISTINCT station_id) FILTER (months_with_data = 12) AS stations_12mo_complete,
       count(DISTINCT station_id) FILTER (months_with_data >= 9) AS stations_9mo_plus,
       round(avg(adt)) AS canton_avg_adt,
       round(avg(adt) FILTER (month_name = 'July')) AS avg_adt_summer_peak,
       round(avg(adt) FILTER (month_name = 'January')) AS avg_adt_winter_trough,
       round(avg(adt) FILTER (quarter = 'Q1')) AS avg_adt_q1,
       round(avg(adt) FILTER (quarter = 'Q3')) AS avg_adt_q3,
       first(month_name ORDER BY adt DESC, month_num) AS peak_month_name, round(max(adt)) AS peak_month_adt,
       first(month_name ORDER BY adt, month_num) AS trough_month_name, round(min(adt)) AS trough_month_adt,
       round(100 * max(adt) / nullif(min(adt), 0)) / 100 AS seasonality_ratio,
       round(stddev_samp(adt) / nullif(avg(adt), 0), 3) AS cv_seasonality,
       CASE WHEN cv_seasonality < 0.08 THEN 'Stable Urban' WHEN cv_seasonality < 0.18 THEN 'Moderate Seasonal'
            WHEN cv_seasonality < 0.30 THEN 'Strong Seasonal' ELSE 'Highly Alpine/Seasonal' END AS seasonality_profile,
       coalesce(mean_share, 0) AS avg_hgv_pct_july, coalesce(max_share, 0) AS max_hgv_pct_july,
       round(100 * avg_adt_q3 / nullif(avg_adt_q1, 0)) / 100 AS summer_winter_lift,
       rank() OVER (ORDER BY round(avg(adt)) DESC) AS romandy_traffic_rank
FROM station_months JOIN labels USING (canton) LEFT JOIN freight USING (canton)
WHERE adt IS NOT NULL
GROUP BY canton, canton_name, capital, mean_share, max_share
