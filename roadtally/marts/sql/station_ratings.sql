-- Each station's months by state, its health score and the next maintenance step.
-- job: station_health_mart
-- uses: station_months, noted_days
WITH noted AS (
    SELECT station_id, month(day) AS month_num, count(DISTINCT day) AS days, bool_or(winter) AS winter,
           bool_or(estimated) AS estimated
    FROM noted_days
    GROUP BY ALL
), counted AS (
    SELECT station_id, station_name, canton, road,
           count(*) FILTER (adt <> 0 AND estimated IS NOT TRUE)::INT AS measured_months,
           count(*) FILTER (adt <> 0 AND estimated)::INT AS estimated_months,
           count(*) FILTER (adt = 0)::INT AS zero_months,
           count(*) FILTER (adt IS NULL AND NOT winter)::INT AS outage_months,
           count(*) FILTER (adt IS NULL AND days IS NULL)::INT AS unexplained_months,
           count(*) FILTER (adt IS NULL AND winter)::INT AS closed_months,
           coalesce(sum(days), 0)::INT AS disturbed_days,
           count(adt) >= 6 AND count(DISTINCT adt) = 1 AS is_stuck
    FROM station_months LEFT JOIN noted USING (station_id, month_num)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN is_stuck OR closed_months = 12 THEN 0
            ELSE round((1000 * measured_months + 750 * estimated_months + 500 * zero_months + 250 * outage_months)
                       / (12 - closed_months)) / 10 END AS health_score,
       CASE WHEN health_score >= 95 THEN 'good' WHEN health_score >= 80 THEN 'fair'
            WHEN health_score >= 50 THEN 'poor' ELSE 'critical' END AS health_rating,
       CASE WHEN is_stuck OR outage_months + unexplained_months + closed_months = 12 THEN 'replace counter'
            WHEN unexplained_months > 0 OR zero_months > 0 THEN 'inspect on site'
            WHEN outage_months > 0 THEN 'confirm repair'
            WHEN estimated_months > 0 THEN 'check estimates' ELSE 'none' END AS maintenance_action
FROM counted
